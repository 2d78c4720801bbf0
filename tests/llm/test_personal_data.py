"""Tests for PII detection and redaction. All addresses, numbers, names and keys are synthetic."""

import random
import re
from collections import defaultdict
from itertools import permutations, product

from placeharvest.llm import personal_data
from tests.llm.corpus import EDGE_CASE_ROWS, table
from tests.support.frames import assert_rows, rows, stored_sizes


def extract_digits(value):
    return [int(c) for c in value if c.isdigit()]


def passes_luhn(value):
    doubled = (
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(value)))
    )
    return sum(doubled) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 12 <= len(extract_digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_seed_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (regex, is_valid) in RULES.items()
        for match in re.finditer(regex, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_report_spans(spark, docs, **options):
    findings_df = personal_data.find_personal_data(
        table(spark, docs), **options
    ).findings
    return [
        (doc_id, [(span["kind"], span["start"], span["end"]) for span in spans])
        for doc_id, spans in rows(
            personal_data.personal_data_report(table(spark, docs), findings_df)
        )
    ]


def test_seed_spans_match_reference_regex_search(spark):
    rng = random.Random(3)
    fragments = "a@b.c|_|.|@|-| |+|1|0|255|256|007|1.2.3.4"
    fragments += "|4111 1111 1111 1111|+1 (555) 010-0199|😀|é|x|\n"
    texts = [
        "".join(rng.choices(fragments.split("|"), k=rng.randint(1, 25)))
        for _ in range(600)
    ]
    texts += ["a@b.c_d@e.f", "999.1.2.3.4", "+411111111117", "000000000000@example.org"]
    docs = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (0, texts[0]),
        (None, texts[1]),
        (2, texts[3]),
    ]
    seeds = [
        (doc_id, [span for span in spans if span[0] != "identifier"])
        for doc_id, spans in collect_report_spans(spark, docs, iterations=1)
    ]
    expected = [(doc_id, find_seed_spans(text)) for doc_id, text in docs]
    assert sorted(seeds, key=repr) == sorted(expected, key=repr)


def test_long_runs_and_many_matches_avoid_stack_overflow_and_quadratic_time(spark):
    long_runs = " ".join(
        ["a" * 300_000, "7" * 300_000, "1 " * 50_000, "a." * 50_000, "@ .5 +"]
    )
    many_emails = "é x@example.org " * 5000
    spans_by_doc = dict(
        collect_report_spans(
            spark,
            [(1, f"{long_runs} x@{'y.' * 20_000}z"), (2, many_emails)],
            iterations=1,
        )
    )
    assert spans_by_doc[1] == [("email", len(long_runs) + 1, len(long_runs) + 40_004)]
    assert spans_by_doc[2] == find_seed_spans(many_emails)


def test_discovered_identifiers_bootstrap_new_patterns(spark):
    texts = [f"Please reach me at user{n}@example.org today" for n in range(40)]
    texts += [f"Please reach me at ghost_{n} today" for n in range(8)]
    texts += [f"my handle: ghost_{n}" for n in range(8)] + ["my handle: stray_cat"]
    texts += [f"built for model XR-{n}00" for n in range(10, 30)] + [
        "built for model 10.0.0.1"
    ]

    def collect_identifiers(iterations):
        return {
            texts[doc_id][start:end]
            for doc_id, spans in collect_report_spans(
                spark, list(enumerate(texts)), **iterations
            )
            for kind, start, end in spans
            if kind == "identifier"
        }

    first_pass_identifiers = {f"ghost_{n}" for n in range(8)}
    assert collect_identifiers({"iterations": 1}) == first_pass_identifiers
    assert collect_identifiers({}) == first_pass_identifiers | {"stray_cat"}


def reference_bootstrap(texts, iterations=3):
    """Return the identifier spans found by bootstrapping. Assumes whitespace-delimited tokens."""
    occurrences = []
    values_by_pattern = defaultdict(set)
    for doc_id, text in enumerate(texts):
        words = list(re.finditer(r"\S+", text))
        for i, word in enumerate(words):
            pattern = tuple(
                prev_word[0].lower() for prev_word in words[max(i - 3, 0) : i]
            )
            occurrences.append((doc_id, pattern, word))
            values_by_pattern[pattern].add(word[0])
    seeds = {
        text[start:end] for text in texts for _, start, end in find_seed_spans(text)
    }
    known_scores = dict.fromkeys(seeds, 1.0)

    def compute_confidence(values):
        shapes = {v: v if v.isalpha() else re.sub(r"[^\W_]", "0", v) for v in values}
        same_shape_scores = (
            [known_scores.get(v, 0) for v in values if shapes[v] == shape]
            for shape in shapes.values()
        )
        return (
            sum(map(max, same_shape_scores))
            / (len(values) + 1)
            * (len(values & known_scores.keys()) >= 3)
        )

    for _ in range(iterations):
        accepted = {
            p: score
            for p in values_by_pattern
            if (score := compute_confidence(values_by_pattern[p])) >= 0.7
        }
        for pattern, score in accepted.items():
            identifiers = (
                value for value in values_by_pattern[pattern] if not value.isalpha()
            )
            known_scores |= {
                value: max(known_scores.get(value, 0), 0.95 * score)
                for value in identifiers
            }
    return {
        (doc_id, *word.span())
        for doc_id, p, word in occurrences
        if p in accepted and word[0] not in seeds
    }


def collect_identifier_spans(spark, texts, **options):
    report = collect_report_spans(spark, list(enumerate(texts)), **options)
    return {
        (doc_id, *span[1:])
        for doc_id, spans in report
        for span in spans
        if span[0] == "identifier"
    }


def test_discovered_spans_match_reference_bootstrap(spark):
    rng = random.Random(5)
    templates = ["u{}@example.org", "ghost_{}", "x{}-y", "{}z", "word", "other"]
    contexts = {
        f"Say it {'s' * n}": template_pair
        for n, template_pair in enumerate(permutations(templates, 2), 1)
    }
    texts = [
        f"é😀 {context}{' ' * rng.randint(1, 200)}{template.format(rng.randrange(10, 40))} end"
        for context, template_pair in contexts.items()
        for template in rng.choices(template_pair, [rng.randint(1, 12), 1], k=30)
    ]
    expected = reference_bootstrap(texts)
    assert len(expected) > len(reference_bootstrap(texts, iterations=1)) > 0
    assert collect_identifier_spans(spark, texts) == expected


def test_pattern_matches_any_token_after_arbitrary_whitespace(spark):
    values = ["ab_12", "(555) 010 0199", "johnsmith", "müller_77"]
    texts = [f"reach\nME at{' ' * 200}{value}." for value in [*values, "?"]]
    texts += [f"reach me at user{n}@example.org" for n in range(20)]
    assert {
        texts[doc_id][start:end]
        for doc_id, start, end in collect_identifier_spans(spark, texts)
    } == set(values)


def test_custom_seeds_find_other_secrets_without_learning_generic_patterns(spark):
    keys = [f"k{n}x" for n in range(100, 200)]
    texts = [f'config token="{key}"' for key in keys]
    texts += [f"one of the {word}" for word in [*keys[:3], *"abcdefgh"]]
    seeds_df = table(spark, zip(keys[:3]), "value string")
    result = personal_data.find_personal_data(
        table(spark, enumerate(texts)), 1, seeds=seeds_df
    )
    assert_rows(result.patterns.select("pattern"), [('token = " {}',)])
    assert_rows(result.findings.select("doc_id"), zip(range(100)))


def test_words_after_common_phrase_are_not_materialized(spark):
    texts = [f"one of the {''.join(word)}" for word in product("abcdefg", repeat=4)]
    texts += [f"one of the user{n}@example.org" for n in range(3)]
    texts += [f"reach me at user{n}@example.org" for n in range(7)]
    texts += ["reach me at ghost_1", "reach me at home"]
    with stored_sizes() as sizes:
        actual = collect_identifier_spans(spark, texts, iterations=1)
    # The "reach me at" pattern is exactly at the minimum confidence threshold.
    assert actual == reference_bootstrap(texts, iterations=1) and len(actual) == 2
    assert max(sizes) < 50


def test_alphabetic_seeds_count_toward_pattern_confidence(spark):
    names = ["".join(letters) for letters in product("abc", repeat=4)]
    docs_df = table(spark, enumerate(f"my name is {name}" for name in names))
    seeds_df = table(spark, zip(names[5:]), "value string")
    result = personal_data.find_personal_data(docs_df, 1, seeds=seeds_df)
    assert_rows(result.patterns, [("my name is {}", 76 / 82)])


def test_redaction_replaces_only_detected_spans(spark):
    nested = "a_1.2.3.4_5.6.7.8_z@example.org"
    docs_df = table(
        spark, [(1, f"😀 mail {nested} or 10.0.0.1."), (None, "a@b.c"), *EDGE_CASE_ROWS]
    )
    redacted_df = personal_data.redact(
        docs_df, personal_data.find_personal_data(docs_df, 1).findings
    )
    assert redacted_df.columns == docs_df.columns
    expected = [
        (1, "😀 mail <email><ip><ip> or <ip>."),
        (None, "<email>"),
        *EDGE_CASE_ROWS,
    ]
    assert_rows(redacted_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert collect_report_spans(spark, []) == []
