from anchorwise.operators import catalog as cat
from anchorwise.plans import jobs


def test_feature_groups_come_from_the_audited_tables(spark, sf001):
    chosen = jobs.select_feature_groups(spark, sf001)
    assert chosen.inputFiles()
    expected = cat.select_feature_groups(jobs.feature_catalog(spark, sf001), ("temporal", "sleep_history"), jobs.build_feature_matrix(spark, sf001).columns)
    assert chosen.orderBy("position").collect() == expected.orderBy("position").collect()
