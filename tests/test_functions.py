"""Test column expressions on edge cases and against the Python standard library."""

import csv
import io
import random
import unicodedata
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, col, lit

from safralake.functions import geometry, measures, parsing, statistics, text
from safralake.functions.columns import map_values
from tests.support import create_df, reference_slugify


def apply(spark, column_fn, values, data_type="string") -> list:
    df = create_df(spark, f"v {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(column_fn("v")).collect()]


def assert_function_results(
    spark, column_fn, expected: dict, data_type="string"
) -> None:
    assert dict(zip(expected, apply(spark, column_fn, expected, data_type))) == expected


def test_trim_removes_all_leading_and_trailing_whitespace(spark):
    assert_function_results(
        spark,
        text.trim,
        {"\t a  b \r\n": "a  b", "\xa0x\xa0": "x", "  ": "", None: None},
    )


def test_split_name_state_matches_only_trailing_suffix(spark):
    assert_function_results(
        spark,
        lambda v: array(*text.split_name_state(v)),
        {
            "Vale Alto  (MT)": ["Vale Alto", "MT"],
            "Vale (RS) Alto": ["Vale (RS) Alto", None],
            "Vale (mt)": ["Vale (mt)", None],
            "(PR)": ["", "PR"],
        },
    )


def test_slug_normalizes_case_accents_unicode_form_and_punctuation(spark):
    assert_function_results(
        spark,
        text.slug,
        {
            "CODIGO (WMO):": "codigo_wmo",
            "Radiação (kJ/m²)": "radiacao_kj_m2",
            unicodedata.normalize("NFD", "SÃO JOÃO-d'Oeste"): "sao_joao_d_oeste",
            "Paciﬁco ½": "pacifico_1_2",
            " -- ": "",
            None: None,
        },
    )


def test_slug_matches_unicode_normalization(spark):
    unicode_ranges = [
        (0x20, 0x340),
        (0x1E00, 0x20D0),
        (0x2100, 0x2500),
        (0xFB00, 0xFB07),
        (0xFF01, 0xFF5F),
    ]
    unicode_ranges.append((0x1D400, 0x1D420))
    words = [
        f"a{chr(code_point)}b"
        for bounds in unicode_ranges
        for code_point in range(*bounds)
    ]
    assert_function_results(
        spark, text.slug, {word: reference_slugify(word) for word in words}
    )


@pytest.mark.parametrize("separator", [",", ";"])
def test_split_csv_line_round_trips_csv_writer_output(spark, separator):
    rng = random.Random(1)
    expected = {}
    for _ in range(400):
        fields = [
            "".join(rng.choices('ab é,;"$\\', k=rng.randrange(4))) for _ in range(4)
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(
            buffer, delimiter=separator, quoting=quoting, lineterminator=""
        ).writerow(fields)
        expected[buffer.getvalue()] = fields
    expected['"' + 'x""' * 20_000 + '"'] = ['x"' * 20_000]
    assert_function_results(
        spark, lambda v: text.split_csv_line(v, separator), expected
    )


def test_quotes_are_unescaped_only_inside_quoted_fields(spark):
    expected = {
        'a""b,"a""b",""""': ['a""b', 'a"b', '"'],
        '"a"b""c,x"y,""': ['ab""c', 'x"y', ""],
        '"open,""end': ['open,"end'],
    }
    assert_function_results(spark, lambda v: text.split_csv_line(v, ","), expected)


def test_normalize_name_preserves_accents(spark):
    assert_function_results(
        spark, text.normalize_name, {" Área Plantada-Ha.x\t": "área_plantada_ha_x"}
    )


def test_parse_number_accepts_only_decimal_and_scientific_notation(spark):
    valid_cases = {"12": 12.0, "-.8": -0.8, "1.2e+03": 1200.0, " 5.\t": 5.0, "+7": 7.0}
    invalid_inputs = [
        "12,5",
        "7d",
        "NaN",
        "Infinity",
        "0x1p3",
        "1 2",
        "-",
        ".",
        "",
        "١٢",
        "1e",
        None,
    ]
    assert_function_results(
        spark, parsing.parse_number, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_integer_rejects_fractions_and_overflow(spark):
    assert_function_results(
        spark,
        lambda v: parsing.parse_integer(v, "tinyint"),
        {
            "24.0": 24,
            "1.2e1": 12,
            "-128": -128,
            "128": None,
            "23.5": None,
            "1e99": None,
        },
    )
    assert_function_results(
        spark, lambda v: parsing.parse_integer(v, "bigint"), {str(2**63 - 1): 2**63 - 1}
    )


def test_parse_reading_handles_decimal_commas_and_missing_value_sentinels(spark):
    expected = {
        ",8": 0.8,
        "-9989": -9989.0,
        "-9990": None,
        "-9999,0": None,
        "": None,
        None: None,
    }
    assert_function_results(spark, parsing.parse_reading, expected)


def test_parse_br_number_rounds_half_up_to_target_type(spark):
    assert_function_results(
        spark,
        lambda v: parsing.parse_br_number(v, "decimal(8,2)"),
        {
            " 46.479,65 ": Decimal("46479.65"),
            "1.200": Decimal("1200.00"),
            "1,005": Decimal("1.01"),
            "999.999,995": None,
            "-": None,
        },
    )


def test_date_and_hour_parsers_reject_invalid_values_and_formats(spark):
    leap_day = date(2020, 2, 29)
    invalid_dates = dict.fromkeys(
        ["2021-02-29", "2020-2-9", "2020", "2020-02-29 10:00", "2020/02-29"]
    )
    assert_function_results(
        spark,
        parsing.parse_date,
        {"2020-02-29": leap_day, "2020/02/29": None} | invalid_dates,
    )
    assert_function_results(
        spark, parsing.parse_logger_date, {" 2020/02/29": leap_day} | invalid_dates
    )
    expected_hours = {
        "0300 UTC": 3,
        "23:00": 23,
        "2400 UTC": None,
        "03:30": None,
        " 03:00": None,
    }
    assert_function_results(spark, parsing.parse_hour, expected_hours)


def test_parse_municipality_code_requires_exactly_seven_digits(spark):
    expected = {"5100001": 5100001, "510000": None, "5100001\n": None, " 5100001": None}
    assert_function_results(spark, parsing.parse_municipality_code, expected)


def test_map_values_nulls_or_keeps_unmapped_keys(spark):
    mapping = {"S": "d'Oeste\\"}
    assert_function_results(
        spark,
        lambda v: map_values(v, mapping),
        {"S": "d'Oeste\\", "ZZ": None, None: None},
    )
    assert_function_results(
        spark, lambda v: map_values(v, mapping, keep_unmapped=True), {"ZZ": "ZZ"}
    )


def test_classify_change_treats_exactly_one_percent_as_stable(spark):
    expected = {
        1.0: "estavel",
        -1.0: "estavel",
        (70.7 - 70) / 70 * 100: "estavel",
        1.01: "aumento",
        -1.01: "reducao",
        None: "nao_calculavel",
    }
    assert_function_results(spark, measures.classify_change, expected, "double")


def test_area_and_yield_indicators_handle_division_by_zero(spark):
    df = create_df(
        spark,
        "p double, h double, t double, y double",
        [(0, 0, 1, 5), (10, 8, 24, 2500)],
    )
    columns = [
        *measures.area_indicators("p", "h").values(),
        *measures.compute_yield_deviation("t", "h", "y"),
    ]
    assert list(map(tuple, df.select(*columns).collect())) == [
        (0, None, None, None),
        (2, 80, 3000, 20),
    ]


def test_split_gas_label_returns_metric_and_unit(spark):
    assert_function_results(
        spark,
        lambda v: array(*measures.split_gas_label(v)),
        {
            "CO2e (t) GTP-AR2": ["GTP", "tCO2e"],
            "N2O (t)": ["N2O", "t"],
            "N2O": [None, None],
        },
    )


def test_flag_conversion_and_chart_label_formatting(spark):
    assert_function_results(
        spark, measures.flag_to_int, {"sim": 1, "nao": 0, "Sim": None}
    )
    assert_function_results(
        spark, measures.format_percent, {81.64: "81.6%", None: None}, "double"
    )
    assert_function_results(
        spark, measures.format_millions, {8_491_000.0: "8.49M"}, "double"
    )
    expected_signed = {
        0.25: "+0.2%",
        0.75: "+0.8%",
        0.0: "+0.0%",
        -0.01: "-0.0%",
        12345.0: "+12345.0%",
    }
    assert_function_results(
        spark,
        lambda v: measures.format_percent(v, signed=True),
        expected_signed,
        "double",
    )


def test_haversine_distance_matches_quarter_equator_length(spark):
    zero = lit(0.0)
    [distance_km] = apply(
        spark,
        lambda v: geometry.haversine_distance_km(zero, zero, zero, col(v)),
        [90],
        "double",
    )
    assert distance_km == pytest.approx(10007.543, abs=1e-3)


def test_pearson_p_value_matches_closed_form_including_near_zero(spark):
    correlations = [0.0, 0.5, -0.9, 1 - 2**-40, 1.0]
    p_values = apply(
        spark, lambda r: statistics.pearson_p_value(r, lit(4)), correlations, "double"
    )
    assert p_values == pytest.approx(
        [1 - abs(r) for r in correlations], rel=1e-9, abs=0
    )
    assert_function_results(
        spark, lambda r: statistics.pearson_p_value(r, lit(2)), {0.5: None}, "double"
    )
