"""Raw line reading keeps every line, in order, with exact per-file line numbers."""

import random
import tempfile

from pyspark.sql import SparkSession

from recordsmith.sources.lines import read_lines


def test_line_numbers_are_exact_across_splits(spark: SparkSession):
    folder = tempfile.mkdtemp(prefix="lines-")
    rng = random.Random(3)
    expected = {}
    for f in range(3):
        # Made-up lines of varied length, with an empty line and a trailing carriage return.
        lines = [("x" * rng.randint(0, 80)) + f"-{f}-{i}" for i in range(300 + 50 * f)]
        lines[5] = ""
        lines[7] = "abc\r"
        with open(f"{folder}/f{f}.json", "w", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
        expected.update({(f"f{f}.json", i + 1): v for i, v in enumerate(lines)})
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        df = read_lines(spark, folder)
        assert df.rdd.getNumPartitions() > 3
        got = {(r.source_file.rsplit("/", 1)[1], r.line_no): r.value for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == expected
