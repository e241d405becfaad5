"""A table replaced as a whole, atomically: each replacement is a new version.

Versions are folders ``v00000001``, ``v00000002``, ... under the table root.
A version counts only once Spark's job commit has written its ``_SUCCESS``
marker, so a job that fails part-way leaves the previous version in force.
Readers always take the highest committed version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path, jvm

    def versions(self) -> list[int]:
        """Committed version numbers, ascending."""
        fs, root, jvm = self._fs()
        if not fs.exists(root):
            return []
        out = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("v") and name[1:].isdigit():
                if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                    out.append(int(name[1:]))
        return sorted(out)

    def exists(self) -> bool:
        return bool(self.versions())

    def path_of(self, version: int) -> str:
        return f"{self.root}/v{version:08d}"

    def read(self) -> DataFrame:
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self.spark.read.parquet(self.path_of(versions[-1]))

    def publish(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Writes ``df`` as the next version (or as ``version``, overwriting an
        uncommitted or replayed attempt) and returns it read back."""
        if version is None:
            versions = self.versions()
            version = (versions[-1] + 1) if versions else 1
        path = self.path_of(version)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)


class BucketedTable:
    """A table kept as hash buckets of a key column, each versioned alone.

    Layout: ``<root>/bucket=<k>/v=<version>.<attempt>``. A micro-batch
    rewrites only the buckets its keys fall into: it writes them to a
    staging folder in one job and then renames each bucket folder into
    place. A rename is atomic, so every version folder present is complete;
    a replayed batch writes a new attempt of the same version with the same
    content. Readers take, per bucket, the highest version (up to a limit).
    """

    def __init__(self, spark: SparkSession, root: str, key: str, buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.buckets = buckets

    def bucket_col(self, column: str | None = None):
        """The bucket of each row's key (or of another column holding keys)."""
        from pyspark.sql import functions as F

        return F.pmod(F.xxhash64(F.col(column or self.key)), F.lit(self.buckets)).cast("int")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        fs = jvm.org.apache.hadoop.fs.Path(self.root).getFileSystem(conf)
        return fs, jvm.org.apache.hadoop.fs.Path

    def _versions(self) -> dict[int, list[tuple[int, str]]]:
        fs, Path = self._fs()
        out: dict[int, list[tuple[int, str]]] = {}
        root = Path(self.root)
        if not fs.exists(root):
            return out
        for b in fs.listStatus(root):
            name = b.getPath().getName()
            if not (b.isDirectory() and name.startswith("bucket=")):
                continue
            k = int(name.split("=", 1)[1])
            for v in fs.listStatus(b.getPath()):
                vname = v.getPath().getName()
                if v.isDirectory() and vname.startswith("v="):
                    out.setdefault(k, []).append((int(vname[2:].split(".", 1)[0]), v.getPath().toString()))
        return out

    def exists(self) -> bool:
        return bool(self._versions())

    def seeded(self) -> bool:
        """Whether the initial table is in place in every bucket."""
        fs, Path = self._fs()
        return fs.exists(Path(self.root, "_seeded"))

    def mark_seeded(self) -> None:
        """Commits the initial table; until then a restart writes it again."""
        fs, Path = self._fs()
        fs.create(Path(self.root, "_seeded"), True).close()

    def paths(self, up_to: int | None = None, only: set[int] | None = None) -> list[str]:
        """Folders of the newest version of each bucket (at most ``up_to``)."""
        chosen = []
        for k, versions in self._versions().items():
            if only is not None and k not in only:
                continue
            ok = [x for x in versions if up_to is None or x[0] <= up_to]
            if ok:
                chosen.append(max(ok)[1])
        return chosen

    def read(self, up_to: int | None = None, only: set[int] | None = None, schema=None):
        paths = self.paths(up_to, only)
        if not paths:
            return self.spark.createDataFrame([], schema) if schema is not None else None
        return self.spark.read.parquet(*paths)

    def write_buckets(self, df, version: int) -> None:
        """Writes ``df`` (all rows of the buckets it touches) as ``version``."""
        import uuid

        attempt = uuid.uuid4().hex[:12]
        staging = f"{self.root}/_staging/v={version:010d}.{attempt}"
        df.withColumn("bucket", self.bucket_col()).write.partitionBy("bucket").parquet(staging)
        fs, Path = self._fs()
        for status in fs.listStatus(Path(staging)):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("bucket="):
                target_dir = Path(f"{self.root}/{name}")
                fs.mkdirs(target_dir)
                fs.rename(status.getPath(), Path(target_dir, f"v={version:010d}.{attempt}"))
