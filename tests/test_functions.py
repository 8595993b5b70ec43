"""Tests for business rules against hand-calculated cases. The malformed JSON inputs are synthetic."""

import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions import balances, money, pricing, times
from ledgerloom.functions.description import description
from ledgerloom.functions.matching import Keywords, contains_wildcard_term
from ledgerloom.operators.rules import MODES, Rule, apply_rules, parse_rules
from ledgerloom.plans.ledger.classify import with_flags
from ledgerloom.sources.files import read_text
from tests.support import to_sorted_tuples


def assert_expression_results(
    spark, expression, schema: str, cases: list[tuple]
) -> None:
    """Assert the expression's result for each case, given as input values followed by the expected value."""
    df = spark.createDataFrame([case[:-1] for case in cases], schema)
    assert [tuple(row) for row in df.select("*", expression).collect()] == cases


def test_descriptions(spark):
    party_exprs = (
        "'Payee' AS creditor_name",
        "name AS debtor_name",
        "name AS merchant_name",
    )
    cases = [
        ("DOMESTIC_TRANSFER", "DEBIT", None, "rent", "Payee ref: rent"),
        ("DOMESTIC_TRANSFER", "CREDIT", None, "rent", "ref:rent"),
        ("DOMESTIC_TRANSFER", "credit", "Ann", "rent", None),
        ("DOMESTIC_TRANSFER_REFUND", "CREDIT", "", None, ""),
        ("DOMESTIC_TRANSFER_REFUND", "CREDIT", None, None, "Faster payment refund"),
        ("ACQUIRER_SETTLEMENT", "CREDIT", "Ann", "till", None),
        ("INTERNAL_BOOK_TRANSFER", "DEBIT", None, "May house fees", "May house fees"),
        (
            "INTERNAL_BOOK_TRANSFER",
            "DEBIT",
            None,
            "House Fees",
            "Payee ref: House Fees",
        ),
        ("INTERNAL_BOOK_TRANSFER", "DEBIT", None, None, None),
        (
            "ADJUSTMENT",
            "CREDIT",
            None,
            "MIGRATION_CHAPS_HELD_ADJUSTMENT",
            "CHAPS payment released",
        ),
        ("ADJUSTMENT", "DEBIT", None, "", "House debit"),
        ("CARD_TRANSACTION_REFUND", None, None, "order", " ref: order"),
        ("CASH_DEPOSIT", "CREDIT", None, None, "Post Office"),
        ("FX_TRANSFER", "DEBIT", "Ann", "swap", None),
    ]
    schema = "txn_type string, credit_debit_indicator string, name string, transaction_information string"
    df = spark.createDataFrame([case[:-1] for case in cases], schema)
    df = df.selectExpr("*", *party_exprs, "'POST_OFFICE' AS local_instrument")
    assert [row[0] for row in df.select(description()).collect()] == [
        case[-1] for case in cases
    ]


def test_cleared_balances(spark):
    def entry(
        amount: str, indicator: str = "CREDIT", balance_type: str = "InterimCleared"
    ) -> str:
        return f'{{"type":"{balance_type}","creditDebitIndicator":"{indicator}","amount":{{"amount":{amount},"currency":"GBP"}}}}'

    def payload(*entries: str) -> str:
        return f'{{"balances":[{",".join(entries)}]}}'

    cases = [
        (
            payload(
                entry('"1"', balance_type="InterimBooked"),
                entry('"250"', "DEBIT"),
                entry("9"),
            ),
            "-2.5",
        ),
        (payload(entry('"n/a"'), entry("9")), "0"),
        (payload(entry('"-250"', "DEBIT")), "2.5"),
        (payload(entry('"0.12345675"')), "0.001234568"),
        (payload(entry("1e3")), "10"),
        (payload(entry("12345678901234567.89")), "123456789012345.6789"),
        (payload(entry("9" * 31)), "9" * 29 + ".99"),
        (payload(entry("9" * 32)), "0"),
        (payload(entry('"1,234"')), "0"),
        (payload(entry('"\\u0031\\u0032"')), "0.12"),
        (payload(entry("012")), "0"),
        (payload(entry("true")), "0"),
        (payload("7", "null", entry("300")), "3"),
        (payload(entry("300"), ""), "0"),
        (payload(entry("300")) + "\n", "3"),
        (payload(entry("300")) + " {}", "0"),
        (payload(entry("300"))[:-1], "0"),
        (f"[{payload(entry('300'))}]", "0"),
        (payload(entry("300")) + ',"x":1', "0"),
        (payload(entry("300")) + "]", "0"),
        (
            '{"note":1,"note":2,' + payload("7", entry("12345678901234567.89"))[1:],
            "123456789012345.6789",
        ),
        ('{"note":1,"note":2,' + payload(entry("300"))[1:] + ',"x":1', "0"),
        ('{"note":1,"note":02,' + payload(entry("300"))[1:], "0"),
        ('{"note":1,"note":2,3:4,' + payload(entry("300"))[1:], "0"),
        (payload(entry('1,"amount":200')), "2"),
        (None, "0"),
    ]
    assert_expression_results(
        spark,
        balances.cleared_balance(),
        "balance string",
        [(text, Decimal(value)) for text, value in cases],
    )


def test_add_to_balance_preserves_nine_decimal_places(spark):
    cases = [
        tuple(map(Decimal, case))
        for case in [("0.000000001", "1.25", "1.250000001"), ("2e28", "0", "2e28")]
    ]
    assert_expression_results(
        spark, money.add_to_balance("a", "b"), "a decimal(38,9), b decimal(18,2)", cases
    )


def test_word_matches_require_a_space_and_terms_match_literally(spark):
    keywords = Keywords(words=["E.ORG"], anywhere=["5%_\\"], patterns=["a_%b%b"])
    cases = [
        ("e.org", False),
        ("e.org ", True),
        ("x e.org", True),
        ("x e.org\n", False),
        ("x\te.org y", False),
        ("x exorg", False),
        ("15%_\\1", True),
        ("55x\\", False),
        ("a_\nbb", True),
        ("a_b", False),
        ("axbb", False),
        (None, None),
    ]
    assert_expression_results(
        spark, F.expr(keywords.found_in("text")), "text string", cases
    )


def test_contains_wildcard_term(spark):
    cases = [
        ("to ann\nlee", "n_l", True),
        ("to ann lee", "a%e", True),
        ("lee ann", "a%e", False),
        ("ab", "a.", False),
        ("a\\x", "a\\_", True),
        ("x(a\\", "_(a\\", True),
        ("", "", True),
        ("a" * 4000, "%a" * 30 + "b", False),
        (None, "", None),
        ("a", None, None),
        ("ΠΑΠΑΣLTD", "ΠΑΠΑΣ", True),
        ("ΠΑΠΑΣ", "παπας", True),
        ("ALİ X", "AL_ X", True),
        ("TO LEE", "Lee", True),
        ("é\\ex", "É\\E_", True),
        ("éx", "É\\E.", False),
    ]
    assert_expression_results(
        spark,
        F.expr(contains_wildcard_term("text", "name")),
        "text string, name string",
        cases,
    )


def test_payer_is_the_text_before_the_first_ref(spark):
    cases = [
        ("Stripe ref: 1", 1, 0),
        ("Stripe", 0, 0),
        ("Stripe REF 1", 0, 0),
        ("Preferred Stripe ref: 1", 0, 0),
        ("Ann ref: SumUp", 0, 0),
        ("MV ref: 1", 0, 1),
        ("MVref", 0, 0),
    ]
    df = spark.createDataFrame(
        [(case[0], "Inbound") for case in cases], "description string, direction string"
    )
    assert to_sorted_tuples(
        with_flags(df, "pos").select("description", "pos1", "pos2")
    ) == sorted(cases)


def test_cashback_exclusions_apply_from_effective_date(spark):
    cases = [
        (" 06012", datetime(2023, 10, 23, 23, 59), 1, 1),
        (" 06012", datetime(2023, 10, 24), 0, 0),
        ("6012", None, 1, 1),
        ("6211", datetime(2025, 3, 12), 0, 1),
        ("n/a", datetime(2025, 3, 12), 1, 1),
    ]
    purchases_df = spark.createDataFrame(
        [case[:2] for case in cases], "mcc string, value_date_time timestamp_ntz"
    )
    purchases_df = purchases_df.selectExpr(
        "*",
        "'CARD_TRANSACTION' AS txn_type",
        "'DEBIT' AS credit_debit_indicator",
        "-200.00 AS amount_amount",
        "'Plus_with_cashback' AS plan_name",
    )
    cashback_df = purchases_df.select(
        pricing.actual_cashback(), pricing.potential_cashback()
    )
    assert [tuple(row) for row in cashback_df.collect()] == [case[2:] for case in cases]


def test_time_functions_ignore_session_timezone_dst_gap(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 5)
    assert_expression_results(
        spark,
        times.truncate_to_hour("t"),
        "t timestamp_ntz",
        [(dst_gap_time, datetime(2024, 3, 10, 2))],
    )
    assert_expression_results(
        spark,
        times.epoch_micros("t"),
        "t timestamp_ntz",
        [(dst_gap_time, 1710037800000005)],
    )


@pytest.mark.parametrize("compile_limit", [0, 100])
def test_applies_rules_loaded_from_csv(spark, tmp_path, compile_limit):
    rules_path = tmp_path / "rules.csv"
    lines = [
        "flag,priority,mode,term,value",
        "food,9,contains,Joe's ${x},1",
        "food,2,mcc,5812,0",
        "fuel,1,word,oil,7",
    ]
    rules_path.write_text("\n".join(lines))
    df = spark.createDataFrame(
        [
            (1, "JOE'S ${X} oil", "5812"),
            (2, "at joe's ${x}", None),
            (3, "oil", None),
            (4, None, "5812"),
        ],
        "id int, description string, mcc string",
    )
    result_df = apply_rules(
        df, "id", parse_rules(read_text(spark, rules_path.as_uri())), compile_limit
    )
    assert to_sorted_tuples(result_df) == [
        (1, "food", 2, 0),
        (1, "fuel", 1, 7),
        (2, "food", 9, 1),
        (4, "food", 2, 0),
    ]


def test_compiled_and_join_based_rules_give_same_results(spark):
    rng = random.Random(8)

    def random_text(max_length: int) -> str:
        return "".join(
            rng.choices(
                "aAb %\n🙂", [4, 4, 4, 4, 2, 1, 1], k=rng.randint(0, max_length)
            )
        )

    rules = [
        Rule(f"flag {n % 30}", rng.randrange(3), rng.choice(MODES), random_text(8), n)
        for n in range(90)
    ]
    rows = [
        (
            n,
            rng.choice([None, random_text(3), random_text(40), random_text(40)]),
            rng.choice([None, random_text(2)]),
        )
        for n in range(900)
    ]
    rows = spark.createDataFrame(rows, "id int, description string, mcc string")
    compiled_results = to_sorted_tuples(apply_rules(rows, "id", rules))
    assert {rules[row[-1]].mode for row in compiled_results} == set(MODES)
    assert (
        to_sorted_tuples(apply_rules(rows, "id", rules, compile_limit=0))
        == compiled_results
    )


def test_rejects_unknown_rule_mode():
    with pytest.raises(ValueError, match="mode must be one of"):
        Rule("food", 1, "regex", "a", 1)
