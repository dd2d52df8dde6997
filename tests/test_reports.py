"""Tests for reports with no SQL definition, using brute-force and hand-computed expectations."""

import random
from collections import defaultdict
from datetime import timedelta
from string import ascii_lowercase, digits

import pytest

from lendmill.reports import identity, landing, operations, repayments
from lendmill.sources.extract import read_extract
from lendmill.sources.feeds import CUSTOMERS
from lendmill.sources.tables import schema_to_ddl
from lendmill.warehouse.layout import LOAN_WITH_SNAPSHOT_SCHEMA
from lendmill.warehouse.run_log import ATTEMPT_SCHEMA
from tests.samples import RAW_LINES_SCHEMA, at, day, create_dataframe, history
from tests.support import assert_same_rows, collect_sorted_rows


def make_customer(
    customer_id, first_name, last_name, phone=None, email=None, address=None
):
    """Build a synthetic customer record."""
    return (customer_id, first_name, last_name, phone, email, None, address)


class TestDoubleEntries:
    def test_duplicate_matching_rules(self, spark):
        long_address = "7 Long Road " + "and further " * 250
        # All names and contact details are synthetic.
        records = [
            make_customer("typo 1", "Marta", "Olsen", phone="(555) 0101"),
            make_customer(
                "typo 2", "Marta", "Oslen", phone="555-0101", email="m@example.com"
            ),
            make_customer("typo 3", "MÁRTA", "Oslen", email=" M@EXAMPLE.COM"),
            make_customer("spouse", "Henrik", "Olsen", phone="555.0101"),
            make_customer("namesake", "Marta", "Olsen", phone="555-7788"),
            make_customer("moved 1", "Ivo", "Brandt", address=long_address + "end"),
            make_customer("moved 2", "Ivo", "Brandt", address=long_address + "ent"),
            make_customer(
                "elsewhere", "Ivo", "Brandt", address=long_address + "flat two"
            ),
            make_customer(
                "numbered 1", "Noor", "Haddad", email="noor.haddad1@example.com"
            ),
            make_customer(
                "numbered 2", "Noor", "Haddad", email="noor.haddad2@example.com"
            ),
            make_customer(
                "numbered 3", "Noor", "Haddad", email="noor.hadad2@example.com"
            ),
            make_customer("X1", "Tomas", "Veldt"),
            make_customer("x1 ", "Thomas", "Veldt"),
            make_customer("short 1", "Al", "Li", phone="555-0199"),
            make_customer("short 2", "Al", "Lu", phone="555-0199"),
            make_customer("nameless 1", None, None, phone="555-0150"),
            make_customer("nameless 2", "", None, phone="555-0150"),
            make_customer("Y1", None, None),
            make_customer(" y1", None, None),
            make_customer(
                "smith 1",
                "John",
                "Smith",
                "555-0114",
                "js@example.com",
                "14 Main Street",
            ),
            make_customer(
                "smith 2",
                "John",
                "Smith",
                "555-9274",
                "john@example.org",
                "74 Main Street",
            ),
            make_customer(
                "slips 1",
                "Greta",
                "Lindqvist",
                "5550102233",
                "gl@example.com",
                "5 Mill Lane",
            ),
            make_customer(
                "slips 2",
                "Gerta",
                "Lindqvist",
                "5550102238",
                "gll@example.com",
                "5 Mil Lane",
            ),
            make_customer(None, "Marta", "Olsen", phone="555-0101"),
            *[
                make_customer(f"crowd {n}", "Guest", f"No{n // 2}", phone="000-0000")
                for n in range(50)
            ],
        ]
        updates = [make_customer("moved 1", "Ivo", "Brandt", address="1 New Street")]
        duplicates_df = identity.double_entries(
            history(spark, CUSTOMERS, {1: records, 2: updates})
        )
        assert_same_rows(
            duplicates_df.drop("first_name", "last_name"),
            [
                ("typo 1", "typo 1", 3, "phone", 1.0),
                ("typo 2", "typo 1", 3, "email,phone", 0.8),
                ("typo 3", "typo 1", 3, "email", 0.8),
                ("moved 1", "moved 1", 2, "address", 1.0),
                ("moved 2", "moved 1", 2, "address", 1.0),
                ("numbered 2", "numbered 2", 2, "email", 1.0),
                ("numbered 3", "numbered 2", 2, "email", 1.0),
                ("slips 1", "slips 1", 2, "address,email,phone", 1.0),
                ("slips 2", "slips 1", 2, "address,email,phone", 12 / 14),
                ("Y1", " y1", 2, "id", 1.0),
                (" y1", " y1", 2, "id", 1.0),
                ("X1", "X1", 2, "id", 1.0),
                ("x1 ", "X1", 2, "id", 10 / 11),
            ],
        )

    def test_precision_and_recall_with_shared_names_and_households(self, spark):
        rng = random.Random(3)

        def make_string(alphabet: str, length: int) -> str:
            return "".join(rng.choices(alphabet, k=length))

        def make_contacts() -> list[str]:
            street = f"{rng.randint(1, 99)} {rng.choice(streets)} Road"
            return [
                make_string(digits, 10),
                f"{make_string(ascii_lowercase, 8)}@example.com",
                street,
            ]

        def add_typo(value: str) -> str:
            pos = rng.randrange(len(value) - 1)
            edits = [
                value[pos + 1],
                value[pos] * 2 + value[pos + 1],
                value[pos + 1] + value[pos],
            ]
            return value[:pos] + rng.choice(edits) + value[pos + 2 :]

        first_names, last_names, streets = (
            [make_string(ascii_lowercase, 6) for _ in range(25)] for _ in range(3)
        )
        people = [
            [rng.choice(first_names), rng.choice(last_names), *make_contacts()]
            for _ in range(1500)
        ]
        people += [
            [make_string(ascii_lowercase, 6), *relative[1:]]
            for relative in people[:300]
        ]
        records = [make_customer(f"C{n}", *fields) for n, fields in enumerate(people)]
        for n in range(0, 1500, 10):
            first, last, *contacts = people[n]
            contacts = [
                rng.choice([value, add_typo(value), add_typo(value)])
                for value in contacts
            ]
            names = rng.choice(
                [(first, last), (add_typo(first), last), (first, add_typo(last))]
            )
            records.append(make_customer(f"D{n}", *names, *contacts))

        duplicates_df = identity.double_entries(history(spark, CUSTOMERS, {1: records}))
        pairs = {
            (row[1], row[0])
            for row in collect_sorted_rows(
                duplicates_df.filter("customer_id != person_id")
            )
        }
        true_positives = pairs & {(f"C{n}", f"D{n}") for n in range(0, 1500, 10)}
        assert len(true_positives) >= 0.97 * 150 and len(true_positives) >= 0.98 * len(
            pairs
        )

    @pytest.mark.parametrize("crowded", [2, 1000], ids=["split keys", "whole keys"])
    def test_matches_every_typo_variant_among_similar_records(
        self, spark, monkeypatch, crowded
    ):
        monkeypatch.setattr(identity, "CROWDED_PROFILES", crowded)
        rng = random.Random(4)

        def generate_typos(value: str) -> list[str]:
            splits = [(value[:pos], value[pos:]) for pos in range(len(value))]
            return [
                *(head + tail[1:] for head, tail in splits),
                *(head + "z" + tail[skip:] for head, tail in splits for skip in (0, 1)),
                *(head + tail[1::-1] + tail[2:] for head, tail in splits),
                value + "z",
                value[1:] + value[0],
                value[-1] + value[1:-1] + value[0],
            ]

        # All names and contact details are synthetic. The similar, non-matching records sort
        # between the first two records, whether ordered by phone number or by its reverse.
        records = [
            make_customer("C0", "Adele", "Lundgren", "55501023456"),
            make_customer("D0", "Adele", "Lundgren", "55501923456"),
        ]
        for n in range(10):
            records.append(
                make_customer(f"L{n}", "Adele", "Lundgren", f"555015{str(n) * 5}")
            )
            records.append(
                make_customer(f"R{n}", "Adele", "Lundgren", f"{str(n) * 5}523456")
            )
        name_typos = generate_typos("adelelundgren")
        for n in range(1, 200):
            street = "".join(rng.choices(ascii_lowercase, k=20))
            records.append(make_customer(f"C{n}", "Adele", "Lundgren", address=street))
            street_typos = generate_typos(street)
            name = name_typos[n % len(name_typos)]
            street = street_typos[n % len(street_typos)]
            records.append(make_customer(f"D{n}", name, None, address=street))

        duplicates_df = identity.double_entries(history(spark, CUSTOMERS, {1: records}))
        expected = [(f"{prefix}{n}", f"C{n}") for n in range(200) for prefix in "CD"]
        assert_same_rows(duplicates_df.select("customer_id", "person_id"), expected)

    def test_records_sharing_only_prefixes_are_not_candidates(self, spark, monkeypatch):
        rng = random.Random(5)
        original_candidates = identity._candidates
        pair_counts = []

        def spy_on_candidates(profiles_df):
            pairs_df = original_candidates(profiles_df)
            pair_counts.append(pairs_df.count())
            return pairs_df

        # All names and contact details are synthetic. Each group shares a first name and area code.
        records = []
        for group, letter in enumerate("abcdefghij"):
            for n in range(30):
                last_name, phone_suffix = (
                    "".join(rng.choices(chars, k=6))
                    for chars in (ascii_lowercase, digits)
                )
                records.append(
                    make_customer(
                        f"C{group}-{n}", letter * 6, last_name, f"555000{phone_suffix}"
                    )
                )
        records.append(("D", *records[0][1:3], records[0][3][:-1]))

        monkeypatch.setattr(identity, "_candidates", spy_on_candidates)
        duplicates_df = identity.double_entries(history(spark, CUSTOMERS, {1: records}))
        assert_same_rows(duplicates_df.select("customer_id"), [("C0-0",), ("D",)])
        assert pair_counts == [1]

    def test_combines_matches_across_versions_and_clusters_exact_duplicates(
        self, spark
    ):
        # All names and contact details are synthetic.
        def make_record(
            customer_id: str, phone: str, email: str | None = None
        ) -> tuple:
            return make_customer(customer_id, "Adele", "Lundgren", phone, email)

        loads = {
            n: [make_record("A", "55501023456", f"a{n}@example.com")]
            for n in range(1, 9)
        }
        loads[9] = [make_record("B", "55501923456", "a1@example.com")]
        loads[9] += [make_record(f"E{n:02}", "77788899900") for n in range(50)]
        duplicates_df = identity.double_entries(history(spark, CUSTOMERS, loads))
        expected = [(customer_id, "A", "email,phone") for customer_id in "AB"]
        expected += [(f"E{n:02}", "E00", "phone") for n in range(50)]
        assert_same_rows(
            duplicates_df.select("customer_id", "person_id", "matched_on"), expected
        )


def test_shared_contact_links_at_most_twenty_customers(spark):
    records = [make_customer(f"A{n:02}", "", "", phone="1") for n in range(20)]
    records += [make_customer(f"B{n:02}", "", "", email="1") for n in range(21)]
    clusters_df = identity.identity_clusters(history(spark, CUSTOMERS, {1: records}))
    assert_same_rows(clusters_df.groupBy("cluster_size").count(), [(20, 20), (1, 21)])


def test_present_value_at_pool_yield_equals_principal(spark, rough_extract):
    features_df = read_extract(spark, rough_extract, "stored_features")
    pools = defaultdict(list)
    for loan in features_df.dropna(
        subset=["date", "payment_period", "interest_rate"]
    ).collect():
        amount, term, rate = (
            loan.loan_amount or 0,
            loan.payment_period,
            loan.interest_rate,
        )
        if amount > 0 and 1 <= term <= 600 and 0 <= rate <= 100:
            pool_key = (loan.date.replace(day=1), loan.currency_type, loan.category)
            pools[pool_key].append((amount, term, rate))

    def annuity_factor(term, rate):
        return sum((1 + rate / 1200) ** -month for month in range(1, term + 1))

    result = repayments.pool_yields(features_df).collect()

    assert {row[:4] for row in result} == {
        (*pool_key, len(loans)) for pool_key, loans in pools.items()
    }
    for row in result:
        loans = pools[row[:3]]
        present_value = sum(
            p / annuity_factor(n, rate) * annuity_factor(n, row.annual_yield)
            for p, n, rate in loans
        )
        principal = sum(loan[0] for loan in loans)
        rates = [loan[2] for loan in loans]
        assert [present_value, row.principal] == pytest.approx(
            [principal] * 2, rel=1e-11
        )
        assert min(rates) <= row.annual_yield <= max(rates)


@pytest.mark.parametrize("loads_per_block", [3, 10, 1000])
def test_volume_baseline_carries_across_blocks(spark, loads_per_block):
    row_counts = {3: 900, 9: 301, 10: 300, 19: 33, 20: 34}
    loads = [
        ("t", at(1) + timedelta(hours=n), str(n), row_counts.get(n, 100), "Success")
        for n in range(25)
    ]
    schema = "target string, end_time timestamp, task_run_id string, rows_read long, status string"
    anomalies_df = operations.volume_anomalies(
        create_dataframe(spark, schema, loads), 3, loads_per_block
    )
    assert_same_rows(
        anomalies_df.select("task_run_id", "usual_rows", "direction"),
        [("9", 100, "high"), ("19", 100, "low")],
    )


def test_duplicate_files_map_to_longest_earliest_file(spark):
    files = {
        ("whole", 2): ["a", "bcd", "e"],
        ("again", 3): ["a", " ", "bcd", "e", ""],
        ("broken off", 1): ["a", "bcd"],
        ("in mid-line", 1): ["a", "bc"],
        ("reordered", 1): ["bcd", "a"],
        ("header only", 1): "",
    }
    lines = [
        (file_name, line_no, "loans", at(landing_day), text)
        for (file_name, landing_day), texts in files.items()
        for line_no, text in enumerate([f"header of {file_name}", *texts], start=1)
    ]
    assert_same_rows(
        landing.copied_files(create_dataframe(spark, RAW_LINES_SCHEMA, lines)),
        [
            ("loans", "again", 3, "whole", 3),
            ("loans", "broken off", 2, "whole", 3),
            ("loans", "in mid-line", 2, "whole", 3),
        ],
    )


def test_detects_repeated_unexpected_header(spark):
    lines = [
        ("a.csv", n, "loans", at(1), text)
        for n, text in enumerate(["x,y", "1", "x,y"], 1)
    ]
    checks_df = landing.file_checks(create_dataframe(spark, RAW_LINES_SCHEMA, lines))
    assert_same_rows(checks_df.select("header", "repeated_headers"), [("different", 1)])


class TestAuditGaps:
    @pytest.fixture
    def audit(self, spark):
        attempt = ("1", "1", "1", "Success", 5, "WRITE", 5, "t", at(2), at(2), at(2))
        return create_dataframe(spark, schema_to_ddl(ATTEMPT_SCHEMA), [attempt])

    def test_reports_every_unaudited_write(self, spark, audit):
        commits_df = create_dataframe(
            spark,
            "target string, version long, commit_time timestamp, operation string,"
            " operation_metrics map<string, string>",
            [("t", n, at(n), "WRITE", {"numOutputRows": "5"}) for n in (1, 2, 3)],
        )
        findings_df = operations.find_unaudited_writes(commits_df, audit).select(
            "version", "finding"
        )
        assert_same_rows(findings_df, [(1, "not_logged"), (3, "not_logged_yet")])
        unlogged_df = operations.find_unaudited_writes(commits_df, audit.limit(0))
        assert_same_rows(unlogged_df.select("finding"), [("not_logged",)] * 3)

    def test_freshness_detects_outage_of_all_jobs(self, audit):
        assert_same_rows(
            operations.table_freshness(audit, at(5)).select("hours_behind"), [(72.0,)]
        )


def test_repayment_burden_includes_all_borrowers_regardless_of_currency(spark):
    currencies = [("C1", "usd"), ("C2", "USD"), ("C2", "EUR"), ("C3", None)]
    loans = [
        (day(1), c, 1, 100.0, currency, "WEB", 0.0, 1000, 200, 0.0, "A")
        for c, currency in currencies
    ]
    features_df = create_dataframe(
        spark, schema_to_ddl(LOAN_WITH_SNAPSHOT_SCHEMA), loans
    )

    def compute_burden(**usd_rates):
        bands_df = repayments.repayment_burden(
            features_df, day(1).replace(month=2), usd_rates
        )
        return bands_df.select(
            "burden", "borrowers", "unconverted_loans", "instalments_due"
        )

    light_band = ("light", 1, 0, 100.0)
    assert_same_rows(compute_burden(), [light_band, ("unconverted", 2, 2, 100.0)])
    expected_with_eur = [
        light_band,
        ("moderate", 1, 0, 300.0),
        ("unconverted", 1, 1, 0.0),
    ]
    assert_same_rows(compute_burden(EUR=2.0), expected_with_eur)
