"""Test the default settings that the library applies to a caller's SparkSession."""

from crestline.session import default_settings


def test_defaults_preserve_explicit_settings_and_are_unset_on_exit(spark, configure):
    configured_key = "spark.sql.files.maxRecordsPerFile"
    unset_key = "spark.sql.pivotMaxValues"
    configure(configured_key, "7")
    with default_settings(spark, {configured_key: "1", unset_key: "2"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("7", "2")
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "7",
        None,
    )
