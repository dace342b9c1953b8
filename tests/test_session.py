"""What one task reads is bounded, however large the tables are."""

from retentia.session import PARTITION_CONF, bound_partitions


def test_a_large_file_is_read_by_many_tasks(spark, tmp_path):
    path = tmp_path / "large.txt"
    with path.open("wb") as file:
        file.truncate(128 << 20)  # an empty file of this length, which is planned but never read
    names = [*PARTITION_CONF, "spark.sql.files.minPartitionNum"]
    before = {name: spark.conf.get(name, None) for name in names}
    try:
        bound_partitions(spark)
        spark.conf.set("spark.sql.files.minPartitionNum", "1")
        assert spark.read.text(str(path)).rdd.getNumPartitions() >= 8
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
