"""Compare place queries with brute-force reference implementations."""

from collections import Counter
from itertools import combinations

from placeharvest.queries import places
from tests.support.frames import assert_rows, configured, rows
from tests.support.model import (
    fold,
    group_by_key,
    extract_phone_numbers,
    place,
    decode_body,
)


def same_city_pairs(records):
    for city, group in group_by_key(
        sorted(records), lambda record: fold(record.city)
    ).items():
        yield from combinations(group if city else [], 2)


def test_distinct_places(spark, model):
    groups = group_by_key(model.records, lambda record: tuple(map(fold, record[3:7])))
    expected = []
    for key, group in groups.items():
        best = max(
            sorted(group),
            key=lambda record: (sum(map(bool, record[3:])), record.logged_at),
        )
        expected += [(best.link, *best[3:], len(group))] if key[0] else []
    assert_rows(places.distinct_places(spark, model.data_dir), expected)


def test_split_phone_numbers(spark, model):
    phone_counts = Counter(
        phone
        for record in model.records
        for phone in extract_phone_numbers(record.phone_number)
    )
    expected = [
        (record.link, phone, position, phone_counts[phone])
        for record in model.records
        for position, phone in enumerate(extract_phone_numbers(record.phone_number), 1)
    ]
    assert_rows(places.split_phone_numbers(spark, model.data_dir), expected)


def test_similar_place_pairs_matches_brute_force_jaccard(spark, model):
    valid_records = [
        record for record in model.records if fold(record.name) and fold(record.street)
    ]
    texts = {
        record: fold(record.name) + fold(record.street) for record in valid_records
    }
    bigrams = {record: set(zip(text, text[1:])) for record, text in texts.items()}
    expected = []
    for a, b in same_city_pairs(valid_records):
        n_shared = len(bigrams[a] & bigrams[b])
        n_union = len(bigrams[a] | bigrams[b])
        expected += (
            [(a.link, b.link, n_shared / n_union)]
            if 10 * n_shared >= 7 * n_union
            else []
        )
    assert_rows(places.similar_place_pairs(spark, model.data_dir), expected)


def test_cluster_duplicate_places(spark, model):
    match_keys = {
        record: (
            {fold(record.name)} - {""},
            {fold(record.street)} - {""},
            set(extract_phone_numbers(record.phone_number)),
        )
        for record in model.records
    }
    clusters = {record.link: {record.link} for record in model.records}
    for a, b in same_city_pairs(model.records):
        if (
            sum(bool(left & right) for left, right in zip(match_keys[a], match_keys[b]))
            >= 2
        ):
            merged = clusters[a.link] | clusters[b.link]
            clusters |= dict.fromkeys(merged, merged)
    expected = [
        (link, min(cluster), len(cluster)) for link, cluster in clusters.items()
    ]
    assert_rows(places.cluster_duplicate_places(spark, model.data_dir), expected)


def test_catalog_upsert_applies_only_newer_named_pages_and_is_idempotent(
    spark, model, tmp_path
):
    catalog = {
        record.link: (record[3:], record.logged_at, "kept") for record in model.records
    }
    for url, visits in model.named_visits.items():
        fields, seen_at = place(decode_body(visits[-1])), visits[-1].fetched_at
        if url not in catalog:
            catalog[url] = fields, seen_at, "inserted"
        elif seen_at > catalog[url][1]:
            catalog[url] = (
                fields,
                seen_at,
                "confirmed" if fields == catalog[url][0] else "updated",
            )
    expected = [
        (link, *fields, *metadata) for link, (fields, *metadata) in catalog.items()
    ]
    for _ in range(2):
        assert_rows(
            places.upsert_place_catalog(spark, model.data_dir, tmp_path), expected
        )


def test_sample_is_stratified_deterministic_and_unbiased(spark, model):
    sample = rows(places.review_sample(spark, model.data_dir))
    by_city = group_by_key(sorted(model.records), lambda record: record.city)
    assert Counter(row[2] for row in set(sample)) == {
        c: min(len(g), 20) for c, g in by_city.items()
    }
    ranks = []
    for link, *fields, n_city, weight in sample:
        stratum = [(record.link, *record[3:]) for record in by_city[fields[1]]]
        assert (n_city, weight) == (len(stratum), len(stratum) / min(len(stratum), 20))
        ranks.append((stratum.index((link, *fields)) + 1) / (n_city + 1))
    assert not ranks or 0.4 <= sum(ranks) / len(ranks) <= 0.6
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert_rows(places.review_sample(spark, model.data_dir), sample)
