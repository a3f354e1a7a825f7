"""Tests for address matching using brute-force results and injected variants. Addresses and typos are synthetic."""

import random
from collections import Counter
from itertools import combinations

from pyspark.sql.functions import explode, lit

from orderloom.matching import jobs
from orderloom.matching.places import (
    generate_candidate_addresses,
    with_normalized_forms,
)
from orderloom.matching.typos import find_similar_words
from tests.compare import assert_rows, run_sql


def classify_single_edit(a, b):
    """Return the type of the single non-digit edit that turns ``a`` into ``b``, or None if there is no such edit."""
    if len(a) == len(b):
        mismatches = [x + y for x, y in zip(a, b) if x != y]
        return (
            "replace"
            if len(mismatches) == 1 and not set(mismatches[0]) & set("0123456789")
            else None
        )
    shorter, longer = sorted((a, b), key=len)
    if any(
        longer[:i] + longer[i + 1 :] == shorter and longer[i] not in "0123456789"
        for i in range(len(longer))
    ):
        return "insert" if longer is b else "remove"
    return None


def test_single_edit_pairs_match_brute_force(spark, dataset_of):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices("aб1\0\U0001f69a", k=rng.randrange(5))) for _ in range(150)
    ]
    long_text = "ab" * 3000
    texts += [
        long_text,
        long_text + "a",
        "b" + long_text[1:],
        long_text[:3000] + long_text[3001:],
        long_text[:-2] + "ba",
    ]
    dataset = dataset_of(stored_addresses=[*enumerate(texts), (999, None)])
    candidate_pairs = [
        (a, b)
        for a, b in combinations(enumerate(texts), 2)
        if abs(len(a[1]) - len(b[1])) <= 1
    ]
    expected = [
        (i, j, edit)
        for (i, a), (j, b) in candidate_pairs
        if (edit := classify_single_edit(a, b))
    ]
    assert_rows(jobs.address_near_matches(spark, dataset.folder), expected)


def get_place_ids(spark, dataset):
    return dict(
        jobs.match_same_place_addresses(spark, dataset.folder)
        .select("address_id", "place_id")
        .collect()
    )


def test_clusters_address_variants_without_merging_neighbours(
    spark, dataset_of, nothing_is_small
):
    clusters = [
        [
            "Oakwick, Harbour Street 12, flat 5",
            "OAKWICK  Harbour St. 12 apt 5",
            "Oakwik, Hrabour Street 12, flat 5",
            "Oakwick, HarbourStreet 12, flat 5",
            'Oakwick, Harbóur Stret 12, flat 5\n"gate code 4471, ring twice"',
            "Oakwick, Harbour Street 12, flat 5 (2nd floor)",
            "Oakwick, Harbour Street 12 (by the kiosk), flat 5",
        ],
        ["Oakwick, Harbour Street 12, flat 6", "Oakwick, Harbour Street 12; flat 6"],
        [
            "Oakwick, Harbour Street 12, flat 7",
            "Oakwick, Harbour Street 12 (apt. 7) - side gate",
        ],
        ["Oakwick, Harbour Street 12"],
        ["Oakwick, Harbour Street 12a, flat 5"],
        ["Oakwick, Harbour Street 1, flat 25"],
        ["Oakwick, Harbour Lane 12, flat 5"],
        # One edit away from Harbour Street, but too frequent to be treated as a typo.
        *([f"Oakwick, Barbour Street 12, flat {flat}"] for flat in (5, 6, 7)),
        [
            "Дубовск, Тихий переулок 3, квартира 9",
            "Дубовск, Тиxий пер. 3, кв. 9 - звонить дважды",
        ],
        ["", " "],
    ]
    entries = [
        (cluster, text) for cluster, texts in enumerate(clusters) for text in texts
    ]
    first_ids = {
        cluster: id_ for id_, (cluster, _) in reversed(list(enumerate(entries)))
    }
    dataset = dataset_of(
        stored_addresses=[
            *((id_, text) for id_, (_, text) in enumerate(entries)),
            (999, None),
        ],
        stored_orders=[
            {"order_id": id_, "address_id": id_} for id_ in first_ids.values()
        ],
    )
    assert get_place_ids(spark, dataset) == {
        id_: first_ids[cluster] for id_, (cluster, _) in enumerate(entries)
    }


def test_injected_variants_match_originals_in_full_dictionary(
    spark, data_root, dataset_of
):
    addresses = run_sql(
        "FROM stored_addresses WHERE address IS NOT NULL ORDER BY 1",
        f"{data_root}/sf0.1",
    )[1]
    rng = random.Random(7)

    def add_noise(text):
        for _ in range(2):
            pos = rng.choice(
                [pos for pos in range(text.rindex(",")) if text[pos].isalpha()]
            )
            text = text[:pos] + rng.choice(["", "q", text[pos] * 2]) + text[pos + 1 :]
        return text.replace("Street", "St.").replace("flat", "apt") + rng.choice(
            ["", "; code 77"]
        )

    originals = rng.sample(
        [
            entry
            for entry in addresses
            if entry[1].count(",") == 2 and len(entry[1]) < 60
        ],
        400,
    )
    place_ids = get_place_ids(
        spark,
        dataset_of(
            stored_addresses=addresses
            + [(-id_, add_noise(text)) for id_, text in originals]
        ),
    )
    assert sum(place_ids[-id_] == place_ids[id_] for id_, _ in originals) >= 0.95 * len(
        originals
    )
    # About 5% of the sample addresses have a variant, so nearly all others must remain singleton clusters.
    cluster_sizes = Counter(place_ids[id_] for id_, _ in addresses)
    assert (
        len(cluster_sizes) >= 0.93 * len(addresses) and max(cluster_sizes.values()) <= 4
    )


def generate_typos(word, letters):
    """Return all words within one insertion, deletion, substitution or adjacent transposition of ``word``."""
    splits = [(word[:pos], word[pos:]) for pos in range(len(word) + 1)]
    edits = {
        prefix + letter + suffix[skip:]
        for prefix, suffix in splits
        for letter in ["", *letters]
        for skip in (0, 1)
    }
    return edits | {prefix + suffix[1::-1] + suffix[2:] for prefix, suffix in splits}


def test_similar_words_match_brute_force_across_lengths(spark):
    rng, words = random.Random(3), set()
    for length in (3, 5, 9, 18, 19, 20, 21, 60):
        word = "".join(rng.choices("abc", k=length))
        for _ in range(12):
            words.add(word := rng.choice(sorted(generate_typos(word, "abc") - {""})))
    typos = {word: generate_typos(word, "abc") for word in words}
    pairs = [
        (a, b, 1 if b in typos[a] else 2)
        for a in words
        for b in words
        if a != b and typos[a] & typos[b]
    ]
    expected = [
        (a, b, distance)
        for a, b, distance in pairs
        if len(b) >= (3 if distance == 1 else 5)
    ]
    assert_rows(
        find_similar_words(
            spark.range(1).select(explode(lit(sorted(words))).alias("word"))
        ),
        expected,
    )


def test_matching_uses_full_address_regardless_of_token_order_and_length(
    spark, dataset_of
):
    long_name = "Llanfairpwllgwyngyllgogerychwyrndrobwllllantysiliogogogochan"
    clusters = [
        [
            "Flat 5 - Harbour Street 14, Oakwick",
            "gate code 4; 101000; Harbour St 14, flt 5; Oakwick (ring twice)",
        ],
        ["Flat 5 - Mill Lane 70, Dubovsk"],
        ["Oakwick, Harbour Street 5, flat 14"],
        [
            "101000; Oakwick, Mill Lane 3",
            "please hand it to my brother; Oakwick Mill Ln 3",
        ],
        ["101000; Dubovsk, Elm Road 88"],
        ["Elm Road 88; Pinewick"],
        ["Elm Road 88; Upper Ashby"],
        [
            "Oakwick, Harbour Street 12; entrance 2, flat 5",
            "Oakwick, Harbour Street 12, flta 5",
        ],
        ["Oakwick, Harbour Street 12; entrance 2, flat 6"],
        [
            "Oakwick, Harbour Street 77, flat 1",
            "Oakwcik, Hrabour Street 77, flat 1",
            "Aokwcik Harbuor Stret 77 fl 1",
        ],
        [
            f"Oakwick, {long_name} Road 1",
            f"Oakwick, {long_name[:30]}x{long_name[31:]} Rd 1",
        ],
        [
            "Oakwick, Mill Lane, Rosebank Cottage",
            "Rosbeank Cott. - Mill Ln, Oakwick - call 5 min before",
        ],
        ["Oakwick, Mill Lane, Ivybank Cottage"],
    ]
    entries = [
        (cluster, text) for cluster, texts in enumerate(clusters) for text in texts
    ]
    place_ids = get_place_ids(
        spark,
        dataset_of(
            stored_addresses=[(id_, text) for id_, (_, text) in enumerate(entries)]
        ),
    )
    assert [entries[place_ids[id_]][0] for id_ in range(len(entries))] == [
        cluster for cluster, _ in entries
    ]
    assert len(set(place_ids.values())) == len(clusters)


def test_candidate_count_scales_linearly_for_addresses_without_numbers(dataset_of):
    def count_candidates(num_houses):
        rng = random.Random(num_houses)
        names = [
            "".join(rng.choices("abcdefghiklmnop", k=9)) for _ in range(num_houses)
        ]
        texts = [
            f"Oakwick, Mill Lane, {spelling} Cottage"
            for name in names
            for spelling in (name, name[1:])
        ]
        addresses_df = dataset_of(stored_addresses=list(enumerate(texts))).read(
            "addresses"
        )
        return generate_candidate_addresses(
            with_normalized_forms(addresses_df).withColumn("order_count", lit(0))
        ).count()

    assert count_candidates(2000) <= 11 * count_candidates(200)
