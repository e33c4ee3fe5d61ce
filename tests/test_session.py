"""Session settings: excluded optimizer rules are merged, not replaced."""

from foldstats.session import EXCLUDED_RULES, EXCLUDED_RULES_KEY, configure, shared_dir


def test_configure_keeps_user_rules(spark):
    before = spark.conf.get(EXCLUDED_RULES_KEY, None)
    try:
        spark.conf.set(EXCLUDED_RULES_KEY, "org.apache.spark.sql.catalyst.optimizer.ConvertToLocalRelation")
        configure(spark)
        rules = spark.conf.get(EXCLUDED_RULES_KEY).split(",")
        assert "org.apache.spark.sql.catalyst.optimizer.ConvertToLocalRelation" in rules
        assert all(rule in rules for rule in EXCLUDED_RULES)
        configure(spark)
        assert len(spark.conf.get(EXCLUDED_RULES_KEY).split(",")) == len(rules)
    finally:
        spark.conf.set(EXCLUDED_RULES_KEY, before or "")
        configure(spark)


def test_shared_dir_comes_from_the_session(spark):
    assert shared_dir(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")
