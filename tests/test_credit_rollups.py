from tessera.plans import credit
from tests.compare import assert_same


def test_bureau_balance_summary_matches_sql(spark, sf001, duck_sf001):
    got = credit.bureau_balance_credit_summary(spark, sf001)
    assert_same(got, duck_sf001.sql(credit.BUREAU_BALANCE_CREDIT_SUMMARY_SQL), key=["SK_ID_BUREAU"])


def test_pos_cash_summary_matches_sql(spark, sf001, duck_sf001):
    got = credit.pos_cash_credit_summary(spark, sf001)
    assert_same(got, duck_sf001.sql(credit.POS_CASH_CREDIT_SUMMARY_SQL), key=["SK_ID_PREV", "SK_ID_CURR"])


def test_credit_card_summary_matches_sql(spark, sf001, duck_sf001):
    got = credit.credit_card_credit_summary(spark, sf001)
    assert_same(got, duck_sf001.sql(credit.CREDIT_CARD_CREDIT_SUMMARY_SQL), key=["SK_ID_PREV", "SK_ID_CURR"])


def test_installment_behaviour_matches_sql(spark, sf001, duck_sf001):
    got = credit.installment_payment_behaviour(spark, sf001)
    assert_same(got, duck_sf001.sql(credit.INSTALLMENT_PAYMENT_BEHAVIOUR_SQL), key=["SK_ID_PREV", "SK_ID_CURR"])


def test_bureau_applicant_features_match_sql(spark, sf001, duck_sf001):
    got = credit.bureau_applicant_features(spark, sf001)
    assert_same(got, duck_sf001.sql(credit.BUREAU_APPLICANT_FEATURES_SQL), key=["SK_ID_CURR"])


def test_previous_applicant_features_match_sql(spark, sf001, duck_sf001):
    got = credit.previous_applicant_features(spark, sf001)
    assert_same(got, duck_sf001.sql(credit.PREVIOUS_APPLICANT_FEATURES_SQL), key=["SK_ID_CURR"])


def test_applicant_table_matches_sql_one_row_per_applicant(spark, sf001, duck_sf001):
    got = credit.applicant_feature_table(spark, sf001)
    assert_same(got, duck_sf001.sql(credit.APPLICANT_FEATURE_TABLE_SQL), key=["SK_ID_CURR"])
    apps = spark.read.parquet(sf001 + "/applications.parquet")
    assert got.count() == apps.count() == got.select("SK_ID_CURR").distinct().count()


def test_applicant_table_on_odd_rows(spark, odd):
    got = credit.applicant_feature_table(spark, odd)
    apps = spark.read.parquet(odd + "/applications.parquet")
    assert got.count() == apps.count()


def test_outside_credits_and_request_fields_match_sql(spark, sf001, duck_sf001):
    assert_same(credit.outside_credit_features(spark, sf001), duck_sf001.sql(credit.OUTSIDE_CREDIT_FEATURES_SQL), key=["SK_ID_BUREAU"])
    assert_same(credit.request_feature_mapping(spark, sf001), duck_sf001.sql(credit.REQUEST_FEATURE_MAPPING_SQL), key=["SK_ID_CURR"])
