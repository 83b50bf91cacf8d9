"""Jobs that read the zone panel several times clean the reports only once."""

from epispark.plans import anomalies, daily, features


def reads_reports(df):
    return any("case_reports" in path for path in df.inputFiles())


def test_training_table_reads_the_stored_panel(spark, small_dir):
    assert not reads_reports(features.build_training_table(spark, small_dir))


def test_serving_tables_read_the_stored_panel(spark, small_dir):
    assert not any(reads_reports(df) for df in daily.serving_tables(spark, small_dir).values())


def test_anomaly_features_read_the_stored_panel(spark, small_dir):
    assert not reads_reports(anomalies.anomaly_features(spark, small_dir))
