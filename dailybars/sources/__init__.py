"""Sources: landing-file parsing, file scans by date and storage roots."""
