import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ordermart.functions import cleaning as C
from ordermart.functions import keys as K
from ordermart.functions import pricing as P


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_amount_handles_feed_formats(spark):
    got = one_col(spark, ["$1,234.50", "1234.50", " $12.00 ", "-$5.00", "N/A", "€12,50", None,
                          "1.005"], C.clean_amount)
    assert got == [Decimal("1234.50"), Decimal("1234.50"), Decimal("12.00"), Decimal("-5.00"),
                   None, None, None, Decimal("1.01")]


def test_quantity_zero_is_null_and_fractions_fail(spark):
    assert one_col(spark, ["3", "0", "-1", "2.5", None, " 4 "], C.clean_quantity) == \
        [3, None, -1, None, None, 4]


def test_discount_above_cap_is_rejected_not_capped(spark):
    got = one_col(spark, ["60", "61", "0", "-5", None, "abc", "100"], C.capped_discount)
    assert got == [60.0, None, 0.0, -5.0, None, None, None]


def test_dates_pick_layout_by_shape_without_fallback(spark):
    got = one_col(spark, ["2024-07-01", "01/07/2024", "01/07/2024 10:00:00", "31/02/2024",
                          "2031-01-01", None, "07-01-2024"], C.parse_mixed_date)
    assert got == [dt.date(2024, 7, 1), dt.date(2024, 7, 1), None, None, dt.date(2031, 1, 1),
                   None, None]


def test_event_time_layout(spark):
    got = one_col(spark, ["02/07/2024 10:11:12", "2024-07-02 10:11:12"], C.parse_event_time)
    assert got == [dt.datetime(2024, 7, 2, 10, 11, 12), None]


def test_title_case_splits_words_at_spaces_only(spark):
    got = one_col(spark, ["SÃO LUÍS", "new-york city", "  pune", None], C.title_case)
    assert got == ["São Luís", "New-york City", "  Pune", None]


def test_tier_default_and_empty(spark):
    assert one_col(spark, ["GOLD", None, ""], C.default_tier) == ["Gold", "Standard", ""]


def test_phone_keeps_last_ten_digits(spark):
    got = one_col(spark, ["(+91) 98765-43210", "123-45", "", None], C.phone_digits)
    assert got == ["9876543210", "12345", "", None]


def test_compact_code_deletes_spaces(spark):
    assert one_col(spark, ["Credit Card", "Mobile App", " WEB "], C.compact_code) == \
        ["creditcard", "mobileapp", "web"]


def test_model_and_reusable_boolean_rules_differ(spark):
    values = ["1", "YES", "true", "y", " yes", "no", None]
    model = one_col(spark, values, lambda c: C.truthy(c, C.MODEL_TRUTHY))
    macro = one_col(spark, values, lambda c: C.truthy(c, C.MACRO_TRUTHY, trim=True))
    assert model == [True, True, True, False, False, False, False]
    assert macro == [True, True, True, True, True, False, False]


def test_flatten_tags(spark):
    got = one_col(spark, ['["a","b"]', "[]", None, '["gift \\"set\\""]'], C.flatten_tags)
    assert got == ["a,b", "", None, "gift \\set\\"]


def test_masking(spark):
    df = spark.createDataFrame([(" C-1 ", " A@B.COM "), (None, None)], "id string, e string")
    out = df.select(C.masked_name("id"), C.masked_email("e"), C.clear_email("e")).collect()
    assert out[0][0] == "Customer_C-1" and out[0][2] == "a@b.com"
    assert out[0][1] == "357a20e8c56e69d6f9734d23ef9517e8"
    assert tuple(out[1]) == (None, None, None)


def test_line_amounts_and_margin(spark):
    df = spark.createDataFrame([(2, Decimal("10.00"), 25.0), (3, Decimal("1.50"), None)],
                               "q int, p decimal(12,2), d float")
    gross = P.gross_amount("q", "p")
    out = df.select(gross.alias("g"), P.net_amount(gross, "d").alias("n")).collect()
    assert [(r.g, r.n) for r in out] == [(Decimal("20.00"), 15.0), (Decimal("4.50"), 4.5)]
    m = spark.createDataFrame([(200.0, 150.0), (0.0, 1.0), (None, 1.0)], "l float, c float")
    assert [r[0] for r in m.select(P.margin_pct("l", "c")).collect()] == [25.0, None, None]


def test_surrogate_and_row_keys_treat_nulls_differently(spark):
    df = spark.createDataFrame([("A", None), (None, "A")], "o string, p string")
    sk = [r[0] for r in df.select(K.surrogate_key("o", "p")).collect()]
    rk = [r[0] for r in df.select(K.row_key("o", "p")).collect()]
    assert sk[0] != sk[1]
    assert rk[0] == rk[1]


def test_money_sum_is_null_only_when_all_values_are(spark):
    df = spark.createDataFrame([("a", None, True), ("a", 1.25, False), ("b", None, True)],
                               "k string, v double, ok boolean")
    out = {r.k: r.s for r in df.groupBy("k").agg(
        P.money_sum_where(F.col("ok"), "v").alias("s")).collect()}
    assert out == {"a": 0.0, "b": None}
