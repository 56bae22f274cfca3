"""A table kept as one folder of changes per micro-batch, folded into a base now and then.

Each micro-batch (epoch) writes its changes to a folder of its own and replaces that folder if
the batch is replayed. A base holds everything up to its epoch, so readers take the newest base
and the few epochs after it, however many batches have run. A folder counts once Spark has marked
it complete; until then readers go on with the base before it. Folders older than the newest
base are never read again by a running stream and may be deleted by whoever keeps the storage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EPOCH = "_epoch"
BASE = "_base"
FOLD_EVERY = 10


def latest_per_key(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The most recent row of every key.

    Each key has at most one row per epoch, so a group holds at most as many
    rows as there are epochs to read, however hot the key.
    """
    values = [c for c in changes.columns if c not in keys and c != EPOCH]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(EPOCH)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


@dataclass(frozen=True)
class ChangeLog:
    """The change log in the folder ``path``."""

    spark: SparkSession
    path: str

    def _folder(self, kind: str, epoch: int) -> str:
        return f"{self.path.rstrip('/')}/{kind}={epoch:020d}"

    def epochs(self, kind: str = EPOCH) -> list[int]:
        """Epochs with a complete folder of this kind, ascending."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        marks = hadoop.Path(f"{self.path.rstrip('/')}/{kind}=*/_SUCCESS")
        found = marks.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(marks)
        return sorted(int(mark.getPath().getParent().getName().split("=")[1]) for mark in found or [])

    def write(self, changes: DataFrame, epoch: int) -> None:
        changes.write.mode("overwrite").parquet(self._folder(EPOCH, epoch))

    def write_base(self, rows: DataFrame, epoch: int) -> None:
        """Everything up to and including ``epoch``; ``rows`` must not come from this epoch's base."""
        rows.write.mode("overwrite").parquet(self._folder(BASE, epoch))

    def read(self, before: int | None = None) -> DataFrame | None:
        """The newest base and the changes after it, with their epoch; None if nothing was written.

        ``before`` leaves out that epoch and later ones, as a replayed batch must.
        """
        in_time = lambda kind: [e for e in self.epochs(kind) if before is None or e < before]
        base = in_time(BASE)[-1:]
        parts = [self.spark.read.parquet(self._folder(BASE, e)).withColumn(EPOCH, F.lit(e).cast("long")) for e in base]
        later = [self._folder(EPOCH, e) for e in in_time(EPOCH) if not base or e > base[0]]
        if later:
            changes = self.spark.read.option("basePath", self.path).parquet(*later)
            parts.append(changes.withColumn(EPOCH, F.col(EPOCH).cast("long")))
        return parts[0].unionByName(parts[1]) if len(parts) == 2 else parts[0] if parts else None

    def read_epoch(self, epoch: int) -> DataFrame:
        return self.spark.read.parquet(self._folder(EPOCH, epoch))

    def fold(self, keys: list[str], epoch: int, every: int = FOLD_EVERY) -> None:
        """After every so many epochs, write the latest row of each key as a new base."""
        if epoch % every == every - 1:
            earlier, last = self.read(before=epoch), self.read_epoch(epoch).withColumn(EPOCH, F.lit(epoch).cast("long"))
            self.write_base(latest_per_key(last if earlier is None else earlier.unionByName(last), keys), epoch)
