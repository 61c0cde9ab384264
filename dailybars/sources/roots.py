"""Storage roots: where sources are read and reports and the ledger are written.

A root is a URI (``s3a://bucket/prefix``, ``hdfs://...``, ``file:///...``).
For S3 roots, each bucket gets its own endpoint, region and credentials
through Hadoop's per-bucket S3A settings, set on the session so every read
and write of that bucket uses them.  Credentials are named by environment
variable, never stored.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from urllib.parse import urlparse

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class StorageRoot:
    uri: str
    endpoint: str | None = None
    region: str | None = None
    access_key_env: str | None = None
    secret_key_env: str | None = None

    @property
    def bucket(self) -> str | None:
        parsed = urlparse(self.uri)
        return parsed.netloc if parsed.scheme in ("s3a", "s3") else None

    def settings(self) -> dict[str, str]:
        """The per-bucket S3A settings of this root (empty for other file systems)."""
        if self.bucket is None:
            return {}
        base = f"fs.s3a.bucket.{self.bucket}"
        out = {}
        if self.endpoint:
            out[f"{base}.endpoint"] = self.endpoint
        if self.region:
            out[f"{base}.endpoint.region"] = self.region
        if self.access_key_env and os.environ.get(self.access_key_env):
            out[f"{base}.access.key"] = os.environ[self.access_key_env]
        if self.secret_key_env and os.environ.get(self.secret_key_env):
            out[f"{base}.secret.key"] = os.environ[self.secret_key_env]
        return out

    def apply(self, spark: SparkSession) -> "StorageRoot":
        """Set this root's settings on the session; reads and writes of its bucket pick them up."""
        for k, v in self.settings().items():
            spark.conf.set(k, v)
        return self

    def path(self, key: str) -> str:
        return f"{self.uri.rstrip('/')}/{key.lstrip('/')}"
