import random
from decimal import Decimal
from datetime import date

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import standardize as S


def one_column(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_cpf_keeps_its_digits_however_typed(spark):
    # CPF numbers are drawn at random for the test.
    rng = random.Random(11)
    digits = ["".join(rng.choices("0123456789", k=11)) for _ in range(60)]
    typed = [lambda d: d, lambda d: f"{d[:3]}.{d[3:6]}.{d[6:9]}-{d[9:]}", lambda d: f"\t{d[:5]} / {d[5:]} ", lambda d: f"n. {d[:9]}-{d[9:]}"]
    values = [typed[i % 4](d) for i, d in enumerate(digits)]
    formatted = [f"{d[:3]}.{d[3:6]}.{d[6:9]}-{d[9:]}" for d in digits]
    assert one_column(spark, values, S.standardize_cpf) == formatted
    assert one_column(spark, values, S.mask_cpf) == [f"***.{d[3:6]}.{d[6:9]}-**" for d in digits]


def test_cpf_of_another_length(spark):
    # Ten digits have lost a leading zero; the mask doesn't restore it.
    lengths = ["9" * n for n in range(14)]
    assert one_column(spark, lengths, S.standardize_cpf) == [None] * 10 + ["099.999.999-99", "999.999.999-99", None, None]
    assert one_column(spark, lengths, S.mask_cpf) == [None] * 11 + ["***.999.999-**", None, None]
    other = [None, "sem numero", "\u0669" * 11, "***.702.118-**"]
    assert one_column(spark, other, S.standardize_cpf) == one_column(spark, other, S.mask_cpf) == [None] * 4


def test_postal_codes_are_the_last_eight_digits(spark):
    rng = random.Random(12)
    digits = ["".join(rng.choices("0123456789", k=1 + i % 11)) for i in range(66)]
    values = [f" CEP {d[:2]}.{d[2:5]}-{d[5:]}" for d in digits]
    assert one_column(spark, values, S.standardize_cep) == [("0" * 8 + d)[-8:] for d in digits]
    assert one_column(spark, ["", "-", None, "sem cep"], S.standardize_cep) == [None] * 4


def test_digits_are_ascii_only_and_never_null(spark):
    assert one_column(spark, ["a1b2", None, "٣4"], S.ascii_digits) == ["12", "", "4"]


def test_dates(spark):
    day = date(2023, 11, 27)
    written = ["%d/%m/%Y", "%Y-%m-%d", "%Y/%m/%d", "%d-%m-%Y", "%d.%m.%Y", "%Y%m%d", "%m/%d/%Y", "%d/%m/%Y 08:05", "%Y-%m-%dT23:59:59", " %Y-%m-%d 00:00:00\u00a0"]
    assert one_column(spark, [day.strftime(form) for form in written], S.standardize_date) == [day] * len(written)
    # Day first where both orders are possible; single digits are enough.
    assert one_column(spark, ["4/9/2025", "04/09/2025"], S.standardize_date) == [date(2025, 9, 4)] * 2
    wrong = ["30/02/2023", "27/11/23", "ontem", "2023-11", "120231127", "", None]
    assert one_column(spark, wrong, S.standardize_date) == [None] * len(wrong)


def test_amounts(spark):
    expected = {
        "R$ 3.070,45": "3070.45", "12.05": "12.05", "12,05": "12.05", "R$8,9": "8.90", "-R$ 61,00": "-61.00", "R$ 4.200": "4.20",
        "7,654.32": "7.65", "5e2": "500.00", "0,125": "0.13", "1.00499999999999999999": "1.00",
        "9.876.543": None, "R$": None, "4_000": None, "inf": None, "NaN": None, "gratis": None, None: None,
    }
    assert one_column(spark, list(expected), S.standardize_amount) == [None if e is None else Decimal(e) for e in expected.values()]


def test_numbers_too_large_fail(spark):
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE|cannot be represented"):
        one_column(spark, ["1e30"], S.standardize_amount)


def test_metrics(spark):
    values = ["10.5", "80", " 7.3 ", "10,5", "80%", "1d", "nan", "NaN", "", None, "150", "-0.005", "1e1"]
    expected = ["10.50", "80.00", "7.30", None, None, None, None, None, None, None, "150.00", "-0.01", "10.00"]
    got = one_column(spark, values, lambda c: S.coerce_metric(c, 5))
    assert got == [None if e is None else Decimal(e) for e in expected]


def test_metric_doubles_never_nan(spark):
    values = ["10.5", "NaN", "nan", "inf", "Infinity", "1e400", "80%", None]
    assert one_column(spark, values, S.metric_as_double) == [10.5, None, None, None, None, None, None, None]


def test_null_tokens_exact_and_untrimmed(spark):
    values = ["NA", "na", " NA", "null", "NULL", "None", "", "x", None]
    assert one_column(spark, values, S.null_tokens_to_null) == [None, "na", " NA", None, None, None, None, "x", None]


def test_month_text_truncation(spark):
    values = ["2024-01-20", "01/2024", " 2024-01", "2024-01", "24", None]
    assert one_column(spark, values, S.truncate_month) == ["2024-01", "01/2024", " 2024-0", "2024-01", "24", None]


def test_amounts_too_large_are_told_without_failing(spark):
    assert one_column(spark, ["1e30", "R$ 9.999.999.999,99", "10000000000", "x", None], S.is_amount) == [False, True, False, False, False]
