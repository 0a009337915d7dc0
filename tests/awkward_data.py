"""A small dataset covering the edge cases that the schemas allow.

All data is synthetic, including the malformed text. Keys are deliberately skewed: one text accounts
for a third of the prompts, one prompt for a third of the responses, and one rating key for a third
of the submissions.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from random import Random

TEXTS = [
    "",
    "   ",
    "NULL",
    "\\N",
    " two  words ",
    "\ta b\n",
    "line\r\nbreak\rand\x0bmore\x0c",
    'say "so", twice\\',
    "\N{NO-BREAK SPACE}no\N{EM SPACE}break",
    "caf\N{LATIN SMALL LETTER E WITH ACUTE}",
    "cafe\N{COMBINING ACUTE ACCENT}",
    "\U0001f642 世界",
    "long " * 3000,
]
CATEGORIES = ["code", "Code", " CODE  ", "code\t", "Été", "été", "", "x" * 50 + "  "]
RARE_CATEGORIES = ["y" * 51, "\U0001f642" * 50]
DIFFICULTIES = ["easy", "medium", "hard"] * 5 + [None, "Easy", "easy ", "z" * 21]
TYPES = ["human", "expert", "llm_judge"] * 3 + [None, "Human", "t" * 21]
SCORES = [tenths / 10 for tenths in range(10, 101, 5)] * 3 + [
    8.9,
    6.9,
    4.9,
    0.9,
    10.1,
    -3.5,
    99.9,
]
SUBMITTED_SCORES = [
    0.94,
    0.95,
    10.04,
    10.05,
    7.25,
    7.35,
    99.94,
    99.95,
    -99.95,
    12345.67,
    None,
]
# Near the start of daylight saving time in many zones, a month boundary, and the Unix epoch.
TIMESTAMPS = [
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 10, 31, 12),
    datetime(1969, 12, 31, 20),
]

LARGE_ID = 2**40
UNKNOWN_ID = 999


def build_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Build all twelve tables, with their rows shuffled."""
    rng = Random(seed)
    choice = rng.choice

    def maybe_null(value, null_rate=0.08):
        return None if rng.random() < null_rate else value

    def make_timestamp():
        offset = timedelta(
            hours=choice([0, 6, 24, 48, 168]), microseconds=choice([0, 0, 1, 999_999])
        )
        return maybe_null(choice(TIMESTAMPS) + offset)

    def make_text(suffix):
        return choice(["placeholder", choice(TEXTS), f"text {suffix}"])

    def make_category():
        return choice(RARE_CATEGORIES if rng.random() < 0.05 else CATEGORIES)

    models = [
        (1, "alpha", "Maker", "1.9", date(2024, 1, 1)),
        (2, "alpha", None, "1.10", date(2024, 6, 1)),
        (3, "alpha", "", "2", date(2024, 6, 1)),
        (4, "alpha", "Maker", None, None),
        (5, "Alpha", "Maker", "v" * 51, date(2024, 2, 1)),
        (6, "Écho", "p" * 100 + " ", "1", date(2025, 6, 1)),
        (7, "～wide", "Maker", "1", None),
        (LARGE_ID, "\U0001f642", "Maker", "1", None),
    ]
    model_ids = [row[0] for row in models] + [UNKNOWN_ID]
    models.append((50, "never run", None, None, None))

    prompts = [(-3, "the probe", "Code", "easy", make_timestamp())]
    for prompt_id in [*range(1, 80), *range(LARGE_ID, LARGE_ID + 10)]:
        prompts.append(
            (
                prompt_id,
                make_text(prompt_id),
                make_category(),
                choice(DIFFICULTIES),
                make_timestamp(),
            )
        )
    prompt_ids = [row[0] for row in prompts] + [-3] * 45 + [UNKNOWN_ID] * 3

    def make_response():
        latency = maybe_null(
            choice([0, -1, 250, 250, 800, 900_000, rng.randrange(70_000)])
        )
        word_count = maybe_null(rng.randrange(8), 0.3)
        return (
            choice(prompt_ids),
            choice(model_ids),
            choice(TEXTS),
            word_count,
            latency,
            make_timestamp(),
        )

    responses = [
        (row_id, *make_response())
        for row_id in [*range(-2, 280), *range(LARGE_ID, LARGE_ID + 20)]
    ]
    response_ids = [row[0] for row in responses] + [UNKNOWN_ID]

    evaluators = [
        (n, f"rater {n % 9}", evaluator_type, maybe_null("law"))
        for n, evaluator_type in enumerate(TYPES, 1)
    ]
    evaluators.append((LARGE_ID, "n" * 101, "human", "a" * 101))
    evaluator_ids = [row[0] for row in evaluators] + [UNKNOWN_ID]
    criteria = [
        (1, "truth", "a\nb"),
        (2, "Tone", ""),
        (3, "élan", None),
        (4, "c" * 51, None),
    ]
    criteria_ids = [1, 2, 3, 4, UNKNOWN_ID]
    criteria.append((5, "unused", None))

    evaluations = []
    for response_id in response_ids:
        score_pool = choice([SCORES] * 6 + [[7.0], [None], [2.0, 2.5]])
        for evaluator_id in rng.sample(
            evaluator_ids, choice([0, 1, 1, 2, 3, 4, 4, 14])
        ):
            for criteria_id in rng.sample(criteria_ids, choice([1, 2, 4])):
                score = (
                    7.0
                    if evaluator_id == 6 and score_pool != [None]
                    else maybe_null(choice(score_pool))
                )
                comments = maybe_null(choice(TEXTS[:-1]), 0.7)
                rating = (response_id, evaluator_id, criteria_id, score, comments)
                evaluations.append(
                    (LARGE_ID + 3 * len(evaluations), *rating, make_timestamp())
                )

    def make_incoming_rating():
        random_key = tuple(
            maybe_null(choice(ids), 0.03)
            for ids in (response_ids, evaluator_ids, criteria_ids)
        )
        key = choice(
            [(1, 1, 5), random_key, choice([random_key, choice(evaluations)[1:4]])]
        )
        score = choice(SUBMITTED_SCORES + SCORES[:19])
        comments = maybe_null(choice(TEXTS[:-1]), 0.5)
        return *key, score, comments, make_timestamp(), make_timestamp()

    def make_incoming_prompt():
        return (
            maybe_null(make_text(rng.randrange(60, 100))),
            maybe_null(make_category()),
            choice(DIFFICULTIES),
        )

    def make_feed(size, make_row):
        ids = sorted(rng.sample(range(2 * size), size - 1)) + [2**62]
        rows = [(submission_id, *make_row()) for submission_id in ids]
        return rows + rng.choices(rows, k=size // 8)

    names = ["ann", "ann", "", None, "m" * 100 + "  ", "m" * 101]
    tables = {
        "llm_models": models,
        "prompts": prompts,
        "ai_responses": responses,
        "evaluators": evaluators,
        "evaluation_criteria": criteria,
        "evaluations": evaluations,
        "incoming_evaluators": make_feed(30, lambda: (choice(TYPES), choice(names))),
        "incoming_prompts": make_feed(90, make_incoming_prompt),
        "incoming_responses": make_feed(
            90, lambda: tuple(maybe_null(value) for value in make_response())
        ),
        "incoming_evaluations": make_feed(600, make_incoming_rating),
    }
    _add_rare_cases(tables, rng)
    _add_costs(tables, rng)
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _add_rare_cases(tables: dict[str, list[tuple]], rng: Random) -> None:
    """Add a fast model with no scores, a criterion introduced late, and duplicate rating keys."""
    evaluations = tables["evaluations"]
    tables["llm_models"].append((60, "unscored", None, None, None))
    tables["ai_responses"].append((500, -3, 60, "quick", 1, -1, TIMESTAMPS[0]))
    tables["evaluation_criteria"].append((6, "late", None))
    ratings = [(500, 1, 1, None)]
    ratings += [
        (*row[1:3], 6, rng.choice(SCORES)) for row in rng.sample(evaluations, 30)
    ]
    for row in rng.sample(evaluations, 60):
        ratings += [(*row[1:4], rng.choice(SCORES)) for _ in range(rng.randint(1, 2))]
    evaluations += [
        (row_id, *rating, None, TIMESTAMPS[1]) for row_id, rating in enumerate(ratings)
    ]


def _add_costs(tables: dict[str, list[tuple]], rng: Random) -> None:
    """Add price changes near the response dates, and usage rows with a third on one response."""
    choice = rng.choice
    effective_dates = [
        ts.date() + timedelta(days=offset) for ts in TIMESTAMPS for offset in (0, 1)
    ]
    rates = [0, 0.0001, 2.5, 2.5, 999999.9999]
    tables["model_prices"] = [
        (
            price_id,
            choice([1, 2, 3, 5, 6, LARGE_ID, UNKNOWN_ID]),
            choice(effective_dates),
            choice(rates),
            choice(rates),
        )
        for price_id in range(-5, 35)
    ]
    response_ids = (
        [row[0] for row in tables["ai_responses"]] + [7] * 150 + [UNKNOWN_ID] * 5
    )
    token_counts = [0, -4, 12, 300, 2**31 - 1] * 6 + [None]
    calls = [
        (call_id, choice(response_ids), choice(token_counts), choice(token_counts))
        for call_id in range(900)
    ]
    tables["response_usage"] = calls + rng.choices(calls, k=200)
