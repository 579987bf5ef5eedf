"""Which files make up a table whose rows can be rewritten while others read and append.

A table is a folder of Parquet files. Appended files belong to it as soon as they are written. A rewrite puts
other files in the place of some, in one step:

1. the new rows are written to a hidden folder, then moved beside the other files under names that begin with
   ``rewrite-<id>-``, which readers pass over while that id isn't committed;
2. one small file, the next **version**, commits the id and names the files that it replaces.

A job that stops before step 2 leaves the table as it was. Files that were appended meanwhile, at whatever
moment, aren't among the replaced ones and stay. Replaced files stay on storage for readers that began earlier;
``retired_files`` lists them for whoever cleans up.

One job at a time may rewrite a table. If two try, the second to commit fails and can be run again.
"""

from __future__ import annotations

import json
import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townsquare.sources import fs
from townsquare.sources.files import write_parquet

VERSIONS = "_versions"
REWRITE_PREFIX = "rewrite-"
FILE_PATH = "_metadata.file_path"
#: Spark writes local paths with one slash or three, depending on how it came to know the file.
LOCAL_ROOT = "^file:/+"


def plain(uri: str) -> str:
    return re.sub(LOCAL_ROOT, "file:/", uri)


@dataclass(frozen=True)
class Version:
    """The newest committed state of a table: replaced files (URIs, local ones with one slash) and rewrites in force."""

    number: int = 0
    replaced: frozenset[str] = frozenset()
    rewrites: frozenset[str] = frozenset()

    def holds(self, uri: str) -> bool:
        """Whether a file belongs to the table."""
        name = uri.rsplit("/", 1)[-1]
        return plain(uri) not in self.replaced and (not name.startswith(REWRITE_PREFIX) or name.split("-")[1] in self.rewrites)

    def visible(self, rows: DataFrame) -> DataFrame:
        """Rows of the files that belong to the table. Spark skips the other files when it lists them."""
        path = F.regexp_replace(FILE_PATH, LOCAL_ROOT, "file:/")
        name = F.substring_index(path, "/", -1)
        written_here = ~name.startswith(REWRITE_PREFIX)
        if self.rewrites:
            written_here |= F.split_part(name, F.lit("-"), F.lit(2)).isin(*self.rewrites)
        rows = rows.where(written_here)
        return rows.where(~path.isin(*self.replaced)) if self.replaced else rows


def current(spark: SparkSession, location: str) -> Version | None:
    """The newest version of the table in a folder, or None if nothing was ever rewritten there."""
    folder = f"{location}/{VERSIONS}"
    if not fs.exists(spark, folder):
        return None
    committed = [path for path, _ in fs.children(spark, folder) if path.rsplit("/", 1)[-1].isdigit()]
    if not committed:
        return Version()
    newest = max(committed)
    state = json.loads(fs.read_text(spark, newest))
    return Version(int(newest.rsplit("/", 1)[-1]), frozenset(state["replaced"]), frozenset(state["rewrites"]))


def replace(
    spark: SparkSession, location: str, rows: DataFrame | None, replaced: list[str], partition_by: tuple[str, ...] = ()
) -> None:
    """Puts ``rows`` in the place of the files ``replaced`` (URIs); ``None`` puts nothing there, without running a job.

    ``rows`` may read the table itself.
    """
    fs.mkdirs(spark, f"{location}/{VERSIONS}")
    before = current(spark, location)
    rewrites, rewrite = set(before.rewrites), uuid.uuid4().hex[:12]
    if rows is not None:
        staging = f"{location}/_{REWRITE_PREFIX}{rewrite}"
        write_parquet(rows, staging, mode="errorifexists", partition_by=partition_by)
        prefix = fs.qualified(spark, staging)
        for number, path in enumerate(fs.data_files(spark, staging)):
            inner = path[len(prefix) :].rsplit("/", 1)[0]
            fs.move(spark, path, f"{location}{inner}/{REWRITE_PREFIX}{rewrite}-{number:06d}.parquet")
        rewrites.add(rewrite)
    state = {"replaced": sorted(before.replaced.union(map(plain, replaced))), "rewrites": sorted(rewrites)}
    fs.write_new(spark, f"{location}/{VERSIONS}/{before.number + 1:012d}", json.dumps(state))


def retired_files(spark: SparkSession, location: str) -> list[str]:
    """Files in a table's folder that no longer belong to it, or never did because their rewrite stopped.

    The library leaves them alone. They can be deleted once no job reads an earlier version and no rewrite is running.
    """
    version = current(spark, location)
    if version is None:
        return []
    return [path for path in fs.data_files(spark, location) if not version.holds(fs.uri(spark, path))]
