import numpy as np
from pyspark.sql import functions as F

from destirank.ml.shards import Shards


def test_shards_compress_repetitive_rows(spark):
    record_dtype = np.dtype([("point", "f8", (500,))])

    def pack_batch(batch):
        return {
            "point": np.where(
                batch["id"].to_numpy()[:, None] % 500 == np.arange(500), 22.5, -0.25
            )
        }

    with Shards(
        spark.range(1_000).withColumn("shard", (F.col("id") % 2).cast("int")),
        2,
        record_dtype,
        pack_batch,
    ) as shards:
        (stored_bytes,) = shards._blocks.select(
            F.sum(F.octet_length("records"))
        ).first()
        totals = shards.sum(lambda _, records: [((0,), records["point"].sum(axis=0))])
    assert stored_bytes < 1_000 * record_dtype.itemsize / 10
    assert totals[0,].tolist() == [2 * 22.5 - 998 * 0.25] * 500
