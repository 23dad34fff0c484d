"""Versioned Parquet tables with safe replacement.

Plain Parquet has no ``UPDATE``/``MERGE``, and overwriting a path while the
new content is still being computed from it deletes the data.  Each write
therefore goes to a new version folder, ``<root>/<name>/v<seq>[-<tag>]``, and
readers take the newest version whose ``_SUCCESS`` marker exists.  The
marker appears only when Spark commits the write job, so a reader never sees a
missing or half-written table, a failed write leaves the previous version in
place, and a table can be rebuilt from its own previous content.

The optional tag records what produced a version (an extract date, a stream
batch id), so a restarted job can see how far it got.  This assumes one writer
per table; old versions are kept for readers still using them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Tag of candidate versions written for checking before they are published.
STAGED = "staged"


@dataclass(frozen=True)
class Version:
    seq: int
    tag: str | None
    path: str


class TableStore:
    """A folder of versioned Parquet tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._made: set[str] = set()

    # -- file system -----------------------------------------------------
    def _path(self, path: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _exists(self, path: str) -> bool:
        return self._fs(path).exists(self._path(path))

    def path_exists(self, path: str) -> bool:
        return self._exists(path)

    def _children(self, path: str) -> list[str]:
        if not self._exists(path):
            return []
        return [s.getPath().getName() for s in self._fs(path).listStatus(self._path(path))
                if s.isDirectory()]

    # -- removal -----------------------------------------------------------
    def made(self, path: str) -> None:
        """Notes a folder that this store is about to write."""
        self._made.add(path)

    def remove(self, path: str) -> bool:
        """Deletes a folder that this store wrote itself; any other is left alone and False returned."""
        if path not in self._made:
            return False
        self._made.discard(path)
        return self._fs(path).delete(self._path(path), True)

    # -- versions --------------------------------------------------------
    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _listed(self, name: str) -> list[Version]:
        """Version folders of ``name`` in sequence order, committed or not."""
        out = []
        base = self.table_path(name)
        for child in self._children(base):
            if not child.startswith("v"):
                continue
            seq_text, _, tag = child[1:].partition("-")
            if seq_text.isdigit():
                out.append(Version(int(seq_text), tag or None, f"{base}/{child}"))
        return sorted(out, key=lambda v: v.seq)

    def _committed(self, version: Version) -> bool:
        return self._exists(f"{version.path}/_SUCCESS")

    def versions(self, name: str, committed_only: bool = True) -> list[Version]:
        listed = self._listed(name)
        return [v for v in listed if self._committed(v)] if committed_only else listed

    def latest(self, name: str) -> Version | None:
        """The newest committed version that is not a staged candidate.

        Folders are checked newest first, so a read costs one listing and
        usually one marker check, however many versions are kept.
        """
        for v in reversed(self._listed(name)):
            if not (v.tag or "").startswith(STAGED) and self._committed(v):
                return v
        return None

    def stage(self, name: str, df: DataFrame, sort_by: list[str] | None = None) -> Version:
        """Write a candidate version that readers ignore until it is published."""
        return self.write(name, df, tag=STAGED, sort_by=sort_by)

    def rename(self, source: str, target: str) -> None:
        if not self._fs(source).rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def publish(self, name: str, version: Version) -> Version:
        """Make a staged candidate the current version, by renaming its folder."""
        target = version.path[: -len(STAGED)] + "published"
        if not self._fs(version.path).rename(self._path(version.path), self._path(target)):
            raise OSError(f"could not publish {version.path}")
        return Version(version.seq, "published", target)

    def exists(self, name: str) -> bool:
        return self.latest(name) is not None

    def read(self, name: str) -> DataFrame:
        version = self.latest(name)
        if version is None:
            raise FileNotFoundError(f"table {name!r} has no committed version in {self.root}")
        return self.spark.read.parquet(version.path)

    def write(self, name: str, df: DataFrame, tag: str | None = None,
              sort_by: list[str] | None = None) -> Version:
        """Store ``df`` as the next version of ``name`` and return it.

        ``sort_by`` range-partitions and sorts the rows, so that reading the
        files in name order gives them in that order.
        """
        every = self._listed(name)
        seq = (every[-1].seq + 1) if every else 1
        folder = f"v{seq:08d}" + (f"-{tag}" if tag else "")
        path = f"{self.table_path(name)}/{folder}"
        if sort_by:
            df = df.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by)
        df.write.mode("errorifexists").parquet(path)
        return Version(seq, tag, path)

    def replace(self, name: str, df: DataFrame, tag: str | None = None,
                sort_by: list[str] | None = None) -> DataFrame:
        """Write a new version and return a DataFrame reading it back."""
        version = self.write(name, df, tag=tag, sort_by=sort_by)
        return self.spark.read.parquet(version.path)

    # -- append-only tables ------------------------------------------------
    def part_path(self, name: str, tag: str) -> str:
        return f"{self.table_path(name)}/part-{tag}"

    def has_part(self, name: str, tag: str) -> bool:
        return self._exists(f"{self.part_path(name, tag)}/_SUCCESS")

    def append(self, name: str, df: DataFrame, tag: str,
               partition_by: list[str] | None = None) -> bool:
        """Add ``df`` to an append-only table as the part ``tag``, once.

        A part that was committed before is left alone (False is returned),
        so replaying the same tag after a failure adds nothing twice; a part
        left half-written by a failed attempt is rewritten.  ``partition_by``
        lays the part out in folders per value, so readers filtering on those
        columns read only matching folders.
        """
        if self.has_part(name, tag):
            return False
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.part_path(name, tag))
        return True

    def part_tags(self, name: str) -> list[str]:
        return sorted(c[len("part-"):] for c in self._children(self.table_path(name))
                      if c.startswith("part-") and self.has_part(name, c[len("part-"):]))

    def partition_paths(self, name: str, column: str) -> dict[str, str]:
        """The folder of each value of ``column``, by which the parts of an append-only table are laid out."""
        parts = [self.part_path(name, tag) for tag in self.part_tags(name)]
        start = f"{column}="
        return {c[len(start):]: f"{path}/{c}" for path in parts for c in self._children(path) if c.startswith(start)}

    def read_parts(self, name: str, schema, before: str | None = None) -> DataFrame:
        """All committed parts of an append-only table (only tags below ``before``)."""
        tags = [t for t in self.part_tags(name) if before is None or t < before]
        if not tags:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[self.part_path(name, t) for t in tags])

    def latest_before(self, name: str, tag: str) -> Version | None:
        """The newest committed version whose tag sorts below ``tag``."""
        for v in reversed(self._listed(name)):
            if v.tag is not None and v.tag < tag and self._committed(v):
                return v
        return None

    def has_tag(self, name: str, tag: str) -> bool:
        return any(v.tag == tag and self._committed(v) for v in self._listed(name))
