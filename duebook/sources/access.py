"""File system access from Python tasks, using the Spark session's storage configuration.

Python tasks cannot access Hadoop file systems, so they use Arrow's. The session's credentials and
endpoints are converted to Arrow options once, up front, and serialized with each task.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyarrow import fs
from pyspark.sql import SparkSession

from duebook.errors import DuebookError
from duebook.sources import storage

# Returns the settings whose keys start with a given prefix, with the prefix stripped.
HadoopSettingsProvider = Callable[[str], Mapping[str, str]]

# Maps Hadoop S3A config keys to Arrow option names.
_S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "assumed.role.arn": "role_arn",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}


@dataclass(frozen=True)
class ArrowLocation:
    """An Arrow file system class name, a ``path`` on it, and its constructor ``options``."""

    system: str
    path: str
    options: Mapping[str, object] = field(default_factory=dict, repr=False)

    def open(self) -> tuple[fs.FileSystem, str]:
        """Instantiate the file system and return it with the folder path."""
        return getattr(fs, self.system)(**self.options), self.path


def resolve_arrow_location(spark: SparkSession, folder: str) -> ArrowLocation:
    """Resolve a folder to an ``ArrowLocation``; raise if its scheme is unsupported."""
    return to_arrow_location(
        storage.qualify_path(spark, folder), partial(storage.hadoop_settings, spark)
    )


def to_arrow_location(uri: str, get_settings: HadoopSettingsProvider) -> ArrowLocation:
    """Build an ``ArrowLocation`` from a fully qualified URI and its scheme's Hadoop settings."""
    scheme, _, rest = uri.rstrip("/").partition(":")
    authority, _, path = rest.removeprefix("//").partition("/")
    if scheme == "file":
        return ArrowLocation("LocalFileSystem", rest)
    if scheme in ("hdfs", "viewfs"):
        conf = {
            prefix + key: value
            for prefix in ("dfs.", "fs.")
            for key, value in get_settings(prefix).items()
        }
        options = {"host": f"{scheme}://{authority}", "port": 0, "extra_conf": conf}
        return ArrowLocation("HadoopFileSystem", f"/{path}", options)
    if scheme in ("s3", "s3a", "s3n"):
        s3_conf = {
            **get_settings("fs.s3a."),
            **get_settings(f"fs.s3a.bucket.{authority}."),
        }
        options = {
            option: s3_conf[name]
            for name, option in _S3_OPTIONS.items()
            if s3_conf.get(name)
        }
        if s3_conf.get("connection.ssl.enabled") == "false":
            options["scheme"] = "http"
        return ArrowLocation("S3FileSystem", f"{authority}/{path}".rstrip("/"), options)
    if scheme in ("abfs", "abfss", "wasb", "wasbs"):
        container, _, host = authority.partition("@")
        options = {"account_name": host.split(".")[0]}
        if key := get_settings("fs.azure.account.key.").get(host):
            options["account_key"] = key
        return ArrowLocation(
            "AzureFileSystem", f"{container}/{path}".rstrip("/"), options
        )
    if scheme == "gs":
        options = {"project_id": get_settings("fs.gs.").get("project.id")}
        return ArrowLocation(
            "GcsFileSystem", f"{authority}/{path}".rstrip("/"), options
        )
    raise DuebookError(
        f"tasks cannot open {uri}: feeds must lie on a shared disk, HDFS, S3, Azure or GCS"
    )
