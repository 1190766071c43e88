"""Placing documents on shards through a lookup table of prime size.

Each shard has its own order of preference over all slots, a permutation given by its
name.  The shards take turns; each claims the first free slot in its order.  So all
have the same number of slots, give or take one, and adding or removing a shard leaves
most slots as they are.  A document's shard is the one at the slot its id hashes to.
"""

from __future__ import annotations

from collections.abc import Sequence

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Slots of the table: a prime, over a hundred times the number of shards for an even load.
TABLE_SLOTS = 65_537
SHARDS = 64
#: Text in one file of a shard.
FILE_BYTES = 256_000_000


def lookup_table(shards: Sequence[str], slots: int = TABLE_SLOTS) -> list[int]:
    """Number of the shard that holds each slot; ``slots`` is a prime of at least ``len(shards)``."""
    if not 0 < len(set(shards)) == len(shards) <= slots or any(slots % k == 0 for k in range(2, int(slots**0.5) + 1)):
        raise ValueError("shards need names of their own and a table of prime size with a slot for each")
    at = [xxhash.xxh3_64_intdigest(name, seed=1) % slots for name in shards]
    step = [xxhash.xxh3_64_intdigest(name, seed=2) % (slots - 1) + 1 for name in shards]
    table = [-1] * slots
    for turn in range(slots):
        shard = turn % len(shards)
        slot = at[shard]
        while table[slot] >= 0:
            slot = (slot + step[shard]) % slots
        table[slot] = shard
        at[shard] = (slot + step[shard]) % slots
    return table


def place_on_shards(docs: DataFrame, shards: Sequence[str], slots: int = TABLE_SLOTS, key: str = "doc_id") -> DataFrame:
    """``docs`` with the columns slot and shard, which replace columns of those names.

    The broadcast table has ``slots`` rows.  Rows with equal keys share a shard; null keys
    share one too.
    """
    table = docs.sparkSession.createDataFrame([(slot, shards[k]) for slot, k in enumerate(lookup_table(shards, slots))], "slot int, shard string")
    placed = docs.drop("slot", "shard").withColumn("slot", F.pmod(F.xxhash64(key), F.lit(slots)).cast("int"))
    return placed.join(F.broadcast(table), "slot").select(*docs.drop("slot", "shard").columns, "slot", "shard")


def write_shards(placed: DataFrame, folder: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write each shard to a folder ``shard=NAME`` under ``folder`` and return the table that Spark reads back.

    A shard has a file, and a task that writes it, for every ``file_bytes`` of its text.  Rows
    are spread over them by all that they hold, so rows of one key are spread too.  There is
    one broadcast row for each shard.
    """
    spark = placed.sparkSession
    sizes = [F.coalesce(F.octet_length(name), F.lit(0)).cast("bigint") for name, kind in placed.dtypes if kind in ("string", "binary")]
    files = F.greatest(F.ceil(F.sum(sum(sizes, F.lit(0))) / file_bytes), F.lit(1)).cast("int")
    shards = [tuple(row) for row in placed.groupBy("shard").agg(files).collect()]
    known = F.broadcast(spark.createDataFrame(shards, "shard string, files int"))
    whole = [name for name, kind in placed.dtypes if "map<" not in kind and "variant" not in kind]
    row = F.struct(*(placed[name] for name in placed.columns)).alias("row")
    spread = placed.select("shard", row, F.xxhash64(*whole).alias("hash")).join(known, "shard")
    spread = spread.repartition(max(1, sum(n for _, n in shards)), "shard", F.pmod("hash", "files"))
    spread.select("row.*").write.mode("errorifexists").partitionBy("shard").parquet(folder)
    return spark.read.schema(placed.schema).parquet(folder)
