"""Table schemas and constraints.

Readers, audits and loaders are all driven by these definitions, so new columns and constraints
only need to be added here.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

# Allowed values for prompt difficulty and evaluator type, and the valid score range.
DIFFICULTY_LEVELS = ("easy", "medium", "hard")
EVALUATOR_TYPES = ("human", "expert", "llm_judge")
MIN_SCORE, MAX_SCORE = 1, 10
MID_SCORE = (MIN_SCORE + MAX_SCORE) / 2

HUMAN_EVALUATOR_TYPES = ("human", "expert")
JUDGE_TYPE = "llm_judge"

# An item is a (response, criterion) pair; a rating is one evaluator's score for an item.
ITEM_KEY = ("response_id", "criteria_id")
RATING_KEY = ("response_id", "evaluator_id", "criteria_id")


@dataclass(frozen=True)
class Field:
    """A column and its constraints. For a foreign key, ``parent`` names the referenced table."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    allowed: tuple[str, ...] = ()
    bounds: tuple[int, int] | None = None
    parent: str | None = None
    defaults_to_load_time: bool = False


@dataclass(frozen=True)
class Table:
    """A table schema whose first field is the primary key.

    ``unique`` lists the columns of an additional unique key. A table with a ``target`` is a feed:
    it stages unvalidated submissions, delivered at least once, for insertion into the target.
    """

    name: str
    fields: tuple[Field, ...]
    unique: tuple[str, ...] = ()
    target: Table | None = None

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def parents(self) -> set[str]:
        return {field.parent for field in self.fields if field.parent}

    def only(self, *columns: str) -> Table:
        """Return a copy of this schema containing only the given columns."""
        return replace(self, fields=tuple(map(self.field, columns)))

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


def _id_field(name: str, parent: Table | None = None) -> Field:
    return Field(name, "bigint", required=True, parent=parent.name if parent else None)


def _timestamp_field(name: str) -> Field:
    return Field(name, "timestamp_ntz", defaults_to_load_time=True)


def _feed_table(name: str, target: Table, *columns: str | Field) -> Table:
    fields = [
        target.field(column) if isinstance(column, str) else column
        for column in columns
    ]
    return Table(name, (_id_field("submission_id"), *fields), target.unique, target)


MODELS = Table(
    "llm_models",
    (
        _id_field("model_id"),
        Field("model_name", "string", required=True, max_length=100),
        Field("provider", "string", max_length=100),
        Field("version", "string", max_length=50),
        Field("release_date", "date"),
    ),
)
PROMPTS = Table(
    "prompts",
    (
        _id_field("prompt_id"),
        Field("prompt_text", "string", required=True),
        Field("category", "string", required=True, max_length=50),
        Field("difficulty_level", "string", max_length=20, allowed=DIFFICULTY_LEVELS),
        _timestamp_field("created_at"),
    ),
)
RESPONSES = Table(
    "ai_responses",
    (
        _id_field("response_id"),
        _id_field("prompt_id", PROMPTS),
        _id_field("model_id", MODELS),
        Field("response_text", "string", required=True),
        Field("word_count", "int"),
        Field("latency_ms", "int"),
        _timestamp_field("generated_at"),
    ),
)
EVALUATORS = Table(
    "evaluators",
    (
        _id_field("evaluator_id"),
        Field("evaluator_name", "string", required=True, max_length=100),
        Field("evaluator_type", "string", max_length=20, allowed=EVALUATOR_TYPES),
        Field("expertise_area", "string", max_length=100),
    ),
)
CRITERIA = Table(
    "evaluation_criteria",
    (
        _id_field("criteria_id"),
        Field("criteria_name", "string", required=True, max_length=50),
        Field("description", "string"),
    ),
    unique=("criteria_name",),
)
EVALUATIONS = Table(
    "evaluations",
    (
        _id_field("evaluation_id"),
        _id_field("response_id", RESPONSES),
        _id_field("evaluator_id", EVALUATORS),
        _id_field("criteria_id", CRITERIA),
        Field("score", "decimal(3,1)", bounds=(MIN_SCORE, MAX_SCORE)),
        Field("comments", "string"),
        _timestamp_field("evaluated_at"),
    ),
    unique=RATING_KEY,
)

INCOMING_EVALUATORS = _feed_table(
    "incoming_evaluators", EVALUATORS, "evaluator_type", "evaluator_name"
)
INCOMING_PROMPTS = _feed_table(
    "incoming_prompts", PROMPTS, "prompt_text", "category", "difficulty_level"
)
INCOMING_RESPONSES = _feed_table(
    "incoming_responses", RESPONSES, *RESPONSES.columns[1:]
)
INCOMING_EVALUATIONS = _feed_table(
    "incoming_evaluations",
    EVALUATIONS,
    *RATING_KEY,
    replace(EVALUATIONS.field("score"), type="decimal(7,2)"),
    "comments",
    "evaluated_at",
    Field("received_at", "timestamp_ntz"),
)

# Provider prices per million tokens, and token usage for each billed call.
PRICES = Table(
    "model_prices",
    (
        _id_field("price_id"),
        _id_field("model_id"),
        Field("valid_from", "date", required=True),
        Field("input_price", "decimal(10,4)", required=True),
        Field("output_price", "decimal(10,4)", required=True),
    ),
)
USAGE = Table(
    "response_usage",
    (
        _id_field("usage_id"),
        _id_field("response_id"),
        Field("input_tokens", "int"),
        Field("output_tokens", "int"),
    ),
)

STORED_TABLES = (MODELS, PROMPTS, RESPONSES, EVALUATORS, CRITERIA, EVALUATIONS)
FEEDS = (
    INCOMING_EVALUATORS,
    INCOMING_PROMPTS,
    INCOMING_RESPONSES,
    INCOMING_EVALUATIONS,
)
TABLES = {table.name: table for table in (*STORED_TABLES, *FEEDS, PRICES, USAGE)}


def get_required_tables(feeds: Iterable[Table]) -> list[Table]:
    """Return the stored tables needed to load ``feeds``: their targets and referenced tables."""
    required_names = {
        name for feed in feeds for name in (feed.target.name, *feed.parents)
    }
    return [table for table in STORED_TABLES if table.name in required_names]
