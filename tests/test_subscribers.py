"""Tests for name matching and address parsing. All names and addresses are synthetic."""

import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from planlake.subscribers import queries
from planlake.subscribers.addresses import with_address_parts
from planlake.subscribers.identity import match_names
from tests.building import make_event, make_events_df, make_df
from tests.comparing import (
    edit_distance,
    read_input_rows,
    collect_sorted_rows,
    read_update_sequences,
)

FLORES_ADDRESS_PARTS = (
    "Rua das Flores",
    "12",
    "Vila Nova",
    "01234-560",
    "São José do Rio",
    "SP",
)


@pytest.mark.parametrize("dataset", ["awkward_data", "large_data"])
def test_name_matches_equal_brute_force_pairwise_comparison(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    blocks = defaultdict(list)
    for uid, (*_, latest) in sorted(read_update_sequences(data_dir).items()):
        if latest["user_name"] and latest["birth_date"] and latest["state_uf"]:
            name = re.sub("[A-Z]", lambda match: match[0].lower(), latest["user_name"])
            blocks[latest["birth_date"], latest["state_uf"]].append((uid, name))
    expected = sorted(
        (uid_a, uid_b, distance)
        for candidates in blocks.values()
        for (uid_a, name_a), (uid_b, name_b) in combinations(candidates, 2)
        if (distance := edit_distance(name_a, name_b)) <= 2
    )
    assert (
        expected
        and collect_sorted_rows(queries.subscriber_name_matches(spark, data_dir))
        == expected
    )


def test_matching_names_are_paired_once_across_tiles(spark):
    names = {f"u{n:02}": "Ana Lima" if n < 9 else "ANA LIMAS" for n in range(14)}
    events = [
        make_event(n, uid, user_name=name, birth_date="1990-01-01", state_uf="SP")
        for n, (uid, name) in enumerate(names.items())
    ]
    expected = [(a, b, int(names[a] != names[b])) for a, b in combinations(names, 2)]
    assert (
        collect_sorted_rows(match_names(make_events_df(spark, *events), tile_size=2))
        == expected
    )


@pytest.mark.parametrize(
    ("address", "parts", "completeness"),
    [
        (
            "Rua das Flores, 12 Vila Nova 01234-560 São José do Rio / SP",
            FLORES_ADDRESS_PARTS,
            "complete",
        ),
        (
            " RUA DAS FLORES,12  vila nova\n01234560 são josé do rio/sp ",
            FLORES_ADDRESS_PARTS,
            "complete",
        ),
        (
            "Rua das Flores\t\\ 12 Vila Nova 01234-560 São José do Rio / SP",
            FLORES_ADDRESS_PARTS,
            "complete",
        ),
        (
            "Rua das Flores 12 Vila Nova 01234-560 São José do Rio / SP",
            FLORES_ADDRESS_PARTS,
            "complete",
        ),
        (
            "Rua das Flores, nº 12 - Vila Nova, 01234-560 São José do Rio / SP",
            FLORES_ADDRESS_PARTS,
            "complete",
        ),
        ("Rua 7 de Abril, s/n Centro", ("Rua 7 de Abril", "S/N", "Centro"), "partial"),
        (
            "Rua das Flores, Centro 01234-560",
            (FLORES_ADDRESS_PARTS[0], None, "Centro", "01234-560"),
            "partial",
        ),
        ("Rua das Flores, 12b", ("Rua das Flores", "12B"), "partial"),
        ("Rua das Flo", ("Rua das Flo",), "partial"),
        (" ", (), "missing"),
        (None, (), "missing"),
    ],
)
def test_parses_address_parts(spark, address, parts, completeness):
    (actual,) = collect_sorted_rows(
        with_address_parts(make_df(spark, "address string", [(address,)]))
    )
    assert actual == (address, *parts, *[None] * (7 - len(parts)), completeness)


def test_long_address_complement_is_extracted_without_truncation(spark):
    complement = "; ".join(f"bloco {n}, portão {n}" for n in range(2_000))
    address = (
        f"{complement}; Rua das Flores, 12 Vila Nova 01234-560 São José do Rio / SP"
    )
    (actual,) = collect_sorted_rows(
        with_address_parts(make_df(spark, "address string", [(address,)]))
    )
    assert actual == (address, *FLORES_ADDRESS_PARTS, complement, "complete")


def test_complete_addresses_can_be_reconstructed_from_parts(spark, small_data):
    def normalize_address(text: str) -> str:
        return re.sub(r"\W", "", text).lower()

    rows = queries.address_standardization(spark, small_data).collect()
    events = read_input_rows(small_data, "subscription_events")
    expected_counts = Counter((row["uid"], row["address"]) for row in events)
    assert len(rows) == len(expected_counts)
    assert {(row.uid, row.address): row.n_records for row in rows} == expected_counts
    complete_rows = [row for row in rows if row.completeness == "complete"]
    assert sum(row.n_records for row in complete_rows) > 0.9 * len(events)
    for row in complete_rows:
        parts = (
            row.street,
            row.number,
            row.district,
            row.postcode,
            row.town,
            row.address_state,
        )
        reconstructed = (row.complement or "") + "".join(parts)
        assert normalize_address(reconstructed) == normalize_address(row.address)
