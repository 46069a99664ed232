"""Format conversations as training text, with a loss flag on every segment.

A template defines the markers around a turn, which roles are trained on, and a finite-state machine
over roles. The state is the previous turn's role, so validating a turn only requires its predecessor.
Long conversations can therefore be partitioned into blocks of turns, where each block's initial state
is the final state of the previous block.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

START_STATE = "start"

_TURN_SORT_COLUMNS = ("turn", "role", "text")
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "first_problem": pa.string(),
    }
)


def _default_role_transitions() -> dict[str, tuple[str, ...]]:
    return {
        START_STATE: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant", "tool"),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as `opening`, its text and `closing`. `transitions` maps each state to its allowed next roles.

    In roles and texts, `escape` and each `reserved` character are encoded as `escape`, the hex code point
    and a semicolon. Every marker contains a reserved character, so escaped text cannot be mistaken for one.
    """

    opening: str = "<turn {role}>\n"
    closing: str = "</turn>\n"
    reserved: str = "<>"
    escape: str = "\\"
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_closing: bool = False
    transitions: Mapping[str, tuple[str, ...]] = field(
        default_factory=_default_role_transitions
    )
    final_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        markers = [*self.opening.split("{role}"), self.closing]
        if len(markers) != 3 or not all(
            set(marker) & set(self.reserved) for marker in markers
        ):
            raise ValueError(
                "the closing, and the opening on both sides of {role}, need a reserved character"
            )
        if (
            len(self.escape) != 1
            or self.escape in self.reserved
            or re.search("[0-9a-f;]", self.escape + self.reserved)
        ):
            raise ValueError(
                "the escape must be one character; neither it nor a reserved one may occur in a code"
            )

    def escaped(self, text: Column) -> Column:
        for character in self.escape + self.reserved:
            text = F.replace(
                text, F.lit(character), F.lit(f"{self.escape}{ord(character):x};")
            )
        return text

    def unescape(self, text: str) -> str:
        return re.sub(
            f"{re.escape(self.escape)}([0-9a-f]+);",
            lambda match: chr(int(match[1], 16)),
            text,
        )

    def parse(self, formatted_text: str) -> list[tuple[str, str]]:
        """Parse formatted text into one `(role, text)` pair per turn."""
        role_prefix, role_suffix, closing = map(
            re.escape, [*self.opening.split("{role}"), self.closing]
        )
        content_group = f"([^{re.escape(self.reserved)}]*)"
        turns = re.findall(
            f"{role_prefix}{content_group}{role_suffix}{content_group}{closing}",
            formatted_text,
        )
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]

    def segments(self, role: Column, text: Column) -> Column:
        role_prefix, role_suffix = self.opening.split("{role}")
        is_trained_role = role.isin(*self.trained_roles)
        parts = [
            (
                F.concat(F.lit(role_prefix), self.escaped(role), F.lit(role_suffix)),
                F.lit(False),
            ),
            (self.escaped(text), is_trained_role),
            (F.lit(self.closing), is_trained_role & F.lit(self.train_on_closing)),
        ]
        return F.array(
            *(F.struct(part.alias("text"), loss.alias("loss")) for part, loss in parts)
        )

    def problem(self, state: Column, role: Column, is_last: Column) -> Column:
        """Return the validation error for `role` following `state`, or null if valid. The initial state is null."""
        is_allowed = F.lit(False)
        for from_state, next_roles in self.transitions.items():
            is_allowed |= state.eqNullSafe(
                None if from_state == START_STATE else from_state
            ) & role.isin(*next_roles)
        known_roles = sorted(
            {role for next_roles in self.transitions.values() for role in next_roles}
        )
        return (
            F.when(~role.isin(*known_roles), "unknown role")
            .when(~is_allowed, "out of order")
            .when(is_last & ~role.isin(*self.final_roles), "unfinished")
        )


def format_turns(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate(), block_turns: int = 256
) -> DataFrame:
    """Format each turn as `conv_id`, zero-based `position`, `segments` (`text`, `loss`) and a nullable `problem`.

    Rows are ordered by `turn`, nulls last, with ties broken by role and text. A null role or text is treated as
    empty, and rows with a null `conv_id` form one conversation. Every row is formatted, including duplicate and
    invalid ones: the caller filters on `problem` to choose what to train on. Other columns are ignored.
    """
    conv_id = F.col("conv_id").cast("bigint").alias("conv_id")
    keyed_df = turns_df.select(
        F.struct(conv_id, F.floor(F.col("turn") / block_turns).alias("number")).alias(
            "block"
        ),
        "turn",
        *(
            F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in ("role", "text")
        ),
    )
    blocks_df = keyed_df.groupBy("block").agg(
        F.count("*").alias("size"), F.max(F.struct("turn", "role")).alias("last")
    )
    conv_window = Window.partitionBy("block.conv_id").orderBy(
        F.asc_nulls_last("block.number")
    )
    block_state_df = blocks_df.select(
        "block",
        F.lag("last.role").over(conv_window).alias("entry_state"),
        (F.sum("size").over(conv_window) - F.col("size")).alias("turns_before"),
        F.sum("size")
        .over(
            conv_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        .alias("n_turns"),
    )

    block_window = Window.partitionBy("block").orderBy(*_TURN_SORT_COLUMNS)
    position = F.col("turns_before") + F.row_number().over(block_window) - 1
    state = F.coalesce(F.lag("role").over(block_window), "entry_state")
    has_invalid_number = F.col("turn").isNull() | F.col("turn").eqNullSafe(
        F.lag("turn").over(block_window)
    )
    problem = template.problem(
        state, F.col("role"), is_last=position == F.col("n_turns") - 1
    )
    return keyed_df.join(block_state_df, "block").select(
        "block.conv_id",
        position.alias("position"),
        template.segments(F.col("role"), F.col("text")).alias("segments"),
        F.when(has_invalid_number, "missing or repeated number")
        .otherwise(problem)
        .alias("problem"),
    )


def audit_formatted_turns(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Audit the output of `format_turns` by parsing it back and computing sizes and digests per conversation.

    `turns_sha256` covers each turn's role and text, each followed by a line feed, and `loss_sha256`
    covers the unescaped text selected by the loss mask. A digest must be computed sequentially, so the
    turns of a conversation are streamed through a single task, one at a time.
    """

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = (turn.as_py() for batch in batches for turn in batch.to_struct_array())
        digests = (
            _digest_conversation(*conversation, template)
            for conversation in groupby(turns, lambda turn: turn["conv_id"])
        )
        for rows in batched(digests, 4096):
            yield pa.record_batch(list(zip(*rows, strict=True)), _DIGEST_SCHEMA)

    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "position"
    )
    return sorted_df.mapInArrow(digest_batches, from_arrow_schema(_DIGEST_SCHEMA))


def _digest_conversation(
    conv_id: int | None, turns: Iterable[dict], template: ChatTemplate
) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    first_problem = None
    for turn in turns:
        formatted_text = "".join(segment["text"] for segment in turn["segments"])
        for role, text in template.parse(formatted_text):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        loss_text = template.unescape(
            "".join(segment["text"] for segment in turn["segments"] if segment["loss"])
        )
        loss_hash.update(loss_text.encode())
        loss_chars += len(loss_text)
        formatted_chars += len(formatted_text)
        first_problem = first_problem or turn["problem"]
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        first_problem,
    )
