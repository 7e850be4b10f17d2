"""Spark settings shared by the test sessions."""

# The tests run thousands of tiny jobs, which finish before the C2 JIT compiler would pay off.
TEST_SPARK_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "2g",
    "spark.buffer.pageSize": "1m",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
}
