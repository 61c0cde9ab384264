SELECT key, size_bytes, last_modified FROM source_objects WHERE starts_with(key, '2025-03-10')
