from kerbside.session import qualified


def test_paths_without_a_scheme_lie_on_the_default_file_system(spark):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    conf.set("fs.viewfs.mounttable.shared.link./data", "file:///tmp")
    try:
        conf.set("fs.defaultFS", "viewfs://shared/")
        assert qualified(spark, "/data/work") == "viewfs://shared/data/work"
        assert qualified(spark, "file:///tmp/work") == "file:/tmp/work"
    finally:
        conf.set("fs.defaultFS", before)
