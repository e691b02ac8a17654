"""Per-folder manifests that record the row count and input lineage of each zone folder."""

import hashlib
import json
import uuid
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from tillroll.sources import storage

MANIFEST_FILE = "_MANIFEST.json"

# Sentinel version for a folder that does not exist.
ABSENT_VERSION = "absent"

# Maps the role of each of a folder's inputs to that input's version.
SourceVersions = Mapping[str, str]


@dataclass(frozen=True)
class Manifest:
    """Folder metadata that is available without scanning the data.

    Attributes:
        rows: Row count recorded during the write.
        made_from: Input versions. Empty if the data was written without declaring its inputs.
        account: Line counts by outcome, for a folder built from a dump.
        write_id: Unique identifier of the write.
    """

    rows: int
    made_from: SourceVersions = field(default_factory=dict)
    account: Mapping[str, int] = field(default_factory=dict)
    write_id: str = field(default_factory=lambda: uuid.uuid4().hex)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Manifest | None":
        """Read a folder's manifest, or return None if it has none."""
        text = storage.read_text(spark, f"{folder}/{MANIFEST_FILE}")
        return cls(**json.loads(text)) if text else None

    def write(self, spark: SparkSession, folder: str) -> None:
        """Write the manifest under a file name that Spark's readers ignore."""
        storage.write_text(
            spark, f"{folder}/{MANIFEST_FILE}", json.dumps(asdict(self), indent=2)
        )


def compute_version(payload: object) -> str:
    """Return a short, deterministic hash of any JSON-serializable value."""
    return hashlib.sha256(json.dumps(payload, sort_keys=True).encode()).hexdigest()[:24]


def compute_folder_version(spark: SparkSession, folder: str) -> str:
    """Hash the names, sizes and modification times of a folder's files without reading them."""
    if not storage.exists(spark, folder):
        return ABSENT_VERSION
    return compute_version(storage.list_data_files(spark, folder))
