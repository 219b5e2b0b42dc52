import pytest
from pyspark.sql.functions import expr

from tests.support import at, column, make_df, rows
from wardline.functions.codes import dose_number, drug_name
from wardline.functions.literals import quoted
from wardline.operators import codes

PRODUCTS_SCHEMA = "map_order int, code string, title string, pharm_classes string"


@pytest.fixture
def diagnoses(spark):
    return make_df(
        spark,
        "hadm_id int, code string, icd_version int",
        (1, "4280", 9),
        (2, "9999", 9),
        (3, "N183", 10),
    )


@pytest.fixture
def icd_map(spark):
    mapping_rows = [(2, "428", "I501"), (1, "428", "I509"), (3, "4280", "I5020")]
    return make_df(spark, "map_order int, code string, icd10cm string", *mapping_rows)


def test_convert_icd_uses_first_matching_mapping_row(diagnoses, icd_map):
    assert column(codes.convert_icd(diagnoses, icd_map), "icd10_code", "hadm_id") == [
        "I509",
        None,
        "N183",
    ]
    assert (
        column(
            codes.convert_icd(diagnoses, icd_map, by_root=False),
            "icd10_code",
            "hadm_id",
        )[0]
        == "I5020"
    )


@pytest.mark.parametrize(
    "mode, expected",
    [
        ("raw", ["4280", "9999", "N183"]),
        ("converted", ["I509", "N183"]),
        ("root", ["I50", "N18"]),
    ],
)
def test_group_diagnoses_drops_null_codes(diagnoses, icd_map, mode, expected):
    assert (
        column(
            codes.group_diagnoses(codes.convert_icd(diagnoses, icd_map), mode),
            "code",
            "hadm_id",
        )
        == expected
    )


def test_map_ndc_matches_package_code_without_leading_zeros(spark):
    product_rows = [
        (1, "0002-7510", "Insulin", "Insulin [CS], Insulin Analog [EPC]"),
        (2, "0002-7510", "INSULIN", None),
    ]
    products = make_df(
        spark, PRODUCTS_SCHEMA, *product_rows, (3, "0002-7510", "Lispro", None)
    )
    orders = make_df(
        spark, "ndc string", ("2751001",), ("0002-7510-01",), ("0",), (None,)
    )
    first_match = ("2751001", "insulin", [" Insulin Analog [EPC]"])
    assert rows(codes.map_ndc(orders, products)) == [
        first_match,
        ("2751001", "lispro", None),
    ]
    assert rows(codes.map_ndc(orders, products, every_name=False)) == [first_match]


def test_normalizes_free_text_drug_names_and_doses(spark):
    names = {" Vitamin  B\t": "vitamin__b", None: "", "É": "é"}
    doses = {
        ".5": 0.5,
        " 5 ": 5.0,
        "-1e2": -100.0,
        "1-2": None,
        "1,000": None,
        "NaN": None,
        "1d": None,
        "5\n": None,
    }
    for convert, expected in ((drug_name, names), (dose_number, doses)):
        raw_df = make_df(spark, "typed string", *zip(expected))
        assert dict(rows(raw_df, "typed", convert("typed"))) == expected


def test_group_medications_uses_generic_or_prescribed_name(spark):
    schema = "code string, generic_name string, dose string, event_ts timestamp_ntz, stop_ts timestamp_ntz"
    orders = make_df(
        spark,
        schema,
        ("lasix", "furosemide", "20", at(0), at(1)),
        ("x", "y", None, at(0), at(1)),
    )
    assert rows(codes.group_medications(orders), "code", "value") == [
        ("furosemide", 20.0)
    ]
    assert rows(codes.group_medications(orders, generic=False), "code") == [("lasix",)]


def test_exclude_code_prefixes_treats_wildcards_as_literals(diagnoses):
    assert column(
        codes.exclude_code_prefixes(diagnoses, ["42", "_", "."]), "code", "hadm_id"
    ) == ["9999", "N183"]
    assert codes.exclude_code_prefixes(diagnoses, []).count() == 3


def test_search_cohort_matches_by_code_or_title(spark, diagnoses):
    titles = make_df(
        spark,
        "code string, icd_version int, title string",
        ("N183", 10, "KIDNEY"),
        ("9999", 10, "kidney"),
    )
    assert rows(codes.search_cohort(diagnoses, titles, ["428"], "Kidney")) == [
        (1, ["4280"]),
        (3, ["N183"]),
    ]
    with pytest.raises(ValueError):
        codes.search_cohort(diagnoses, titles)


def test_quoted_sql_literals_round_trip(spark):
    values = [
        "it's",
        'a "b"',
        "back\\slash\\",
        "${env:HOME}",
        "line\nbreak",
        "100\\%",
        "😀",
        "",
        None,
    ]
    assert (
        list(spark.range(1).select(*(expr(quoted(value)) for value in values)).first())
        == values
    )
