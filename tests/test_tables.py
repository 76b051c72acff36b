"""Layout of the written person table."""

import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tallyloom.sources.tables import read_person_table, write_by_year


def test_file_count_follows_the_size_not_the_tasks(spark, scratch_dir):
    rows = spark.range(0, 60_000, numPartitions=32).select(
        F.when(F.col("id") % 10 == 0, 2019 + F.col("id") / 10 % 5).otherwise(2024).cast("long").alias("YEAR"), F.col("id").alias("CPSID"))
    write_by_year(rows, f"{scratch_dir}/one")
    assert len(glob.glob(f"{scratch_dir}/one/YEAR=*/*.parquet")) == 6  # not 32 tasks times 6 years
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "100k")
    write_by_year(rows, f"{scratch_dir}/many")
    spark.conf.set(size, before)
    assert len(glob.glob(f"{scratch_dir}/many/YEAR=2024/*.parquet")) > 2  # the large year is split
    assert read_person_table(spark, f"{scratch_dir}/many").exceptAll(read_person_table(spark, f"{scratch_dir}/one")).isEmpty()


def scanned_rows(df):
    """Rows that the query's scan hands on, from Spark's own metrics."""
    df.collect()
    plan, found = df._jdf.queryExecution().executedPlan(), []
    while plan.children().size():
        plan = plan.children().apply(0)
    if plan.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
        plan = plan.executedPlan()
        while plan.children().size():
            plan = plan.children().apply(0)
    return plan.metrics().apply("numOutputRows").value()


def test_looking_up_a_household_skips_most_row_groups(spark, scratch_dir):
    hadoop = spark._jsc.hadoopConfiguration()
    hadoop.set("parquet.block.size", str(1 << 16))
    n = 200_000
    rows = spark.range(0, n, numPartitions=8).select(F.lit(2024).cast("long").alias("YEAR"), F.hash("id").cast("long").alias("CPSID"), F.col("id").alias("SERIAL"))
    write_by_year(rows, f"{scratch_dir}/persons")
    hadoop.unset("parquet.block.size")
    groups = sum(pq.ParquetFile(f).metadata.num_row_groups for f in glob.glob(f"{scratch_dir}/persons/YEAR=*/*.parquet"))
    one = rows.where("SERIAL = 77").first().CPSID
    found = read_person_table(spark, f"{scratch_dir}/persons").where(F.col("CPSID") == one)
    assert groups > 8 and scanned_rows(found) < n / 4
    # Ids that lie between others but don't occur are ruled out by the Bloom filter.
    assert scanned_rows(read_person_table(spark, f"{scratch_dir}/persons").where(F.col("CPSID") == one + 1)) < n / 4
