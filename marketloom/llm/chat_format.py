"""Convert multi-party dialogues into training examples, one per participant, using only Spark SQL."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.functions.expressions import (
    computed_once,
    let,
    literal,
    aliased_columns,
)
from marketloom.llm.spans import cumulative_sums
from marketloom.operators.ranking import has_oversized_group, number_rows
from marketloom.runtime import materialize

SYSTEM_ROLE = "system"
UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Chat message format: ``opening``, the role, a newline, the content, ``closing`` and another newline.

    The role of each non-assistant participant is ``user_prefix`` followed by their name.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    user_prefix: str = "user name="

    def defused(self, text: str) -> str:
        """Escape markers in ``text`` by inserting a space after their first character, to prevent turn injection."""
        for marker in (self.opening, self.closing):
            text = f"replace({text}, {literal(marker)}, {literal(f'{marker[:1]} {marker[1:]}')})"
        return text


def render_per_participant(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), max_turns: int = 256
) -> DataFrame:
    """Render each dialogue once per participant, with them as the assistant and everyone else as a named user.

    ``turns`` has ``conv_id``, ``turn``, ``speaker`` and ``text``; other columns are ignored. The speaker ``system``
    keeps that role and is not a participant. The result has ``conv_id``, ``part``, ``perspective`` (the speaker),
    ``n_turns``, the rendered ``text`` and the loss ``mask``: the code point spans of that speaker's message contents,
    including their closing markers.

    Dialogues are split into chunks of at most ``max_turns`` turns, numbered from 0 in ``part``, and each part is
    rendered only for its own speakers. Long dialogues are therefore distributed across tasks without truncation.

    Turns are ordered by ``turn``, nulls last, then by speaker and text. Duplicate rows are preserved, and null text
    is treated as empty. Whitespace in names is collapsed, and missing names default to ``unknown``. Rows with a null
    ``conv_id`` form one dialogue. A part with only system turns has no perspective and produces no rows.
    """
    normalized_speaker = r"trim(regexp_replace(speaker, r'(?U)\s+', ' '))"
    messages = turns.select(
        "conv_id",
        "turn",
        *aliased_columns(
            speaker=f"coalesce(nullif({normalized_speaker}, ''), '{UNKNOWN_SPEAKER}')",
            text="coalesce(text, '')",
        ),
    )
    parts = (
        _add_message_positions(messages)
        .groupBy("conv_id", *aliased_columns(part=f"(position - 1) DIV {max_turns}"))
        .agg(
            *aliased_columns(
                messages="sort_array(collect_list(struct(position, speaker, text)))"
            )
        )
    )
    perspectives = parts.selectExpr(
        "*",
        f"explode(array_except(messages.speaker, array('{SYSTEM_ROLE}'))) AS perspective",
    )

    role = (
        f"CASE message.speaker WHEN '{SYSTEM_ROLE}' THEN '{SYSTEM_ROLE}' WHEN perspective THEN 'assistant' "
        f"ELSE {literal(template.user_prefix)} || {template.defused('message.speaker')} END"
    )
    header = f"{literal(template.opening)} || {role} || '\\n'"
    body = f"{template.defused('message.text')} || {literal(template.closing)}"
    line = f"struct({header} AS head, {body} AS body, message.speaker = perspective AS is_own)"
    rendered = computed_once(
        perspectives.withColumn(
            "lines", F.expr(f"transform(messages, message -> {line})")
        ),
        "lines",
    )

    def build_loss_mask(end_offsets: str) -> str:
        span = f"named_struct('start', {end_offsets}[i] - 1 - length(line.body), 'end', {end_offsets}[i] - 1)"
        return f"array_compact(transform(lines, (line, i) -> if(line.is_own, {span}, NULL)))"

    return rendered.select(
        "conv_id",
        "part",
        "perspective",
        *aliased_columns(
            n_turns="size(lines)",
            text="array_join(transform(lines, line -> line.head || line.body || '\\n'), '')",
            mask=let(
                cumulative_sums(
                    "transform(lines, line -> length(line.head) + length(line.body) + 1)"
                ),
                build_loss_mask,
            ),
        ),
    )


def _add_message_positions(messages: DataFrame) -> DataFrame:
    order_by = ["turn", "speaker", "text"]
    if not has_oversized_group(messages, ["conv_id"]):
        return number_rows(messages, ["conv_id"], order_by, "position", split=False)
    # A unique tiebreaker lets even a single heavily duplicated turn be range-partitioned.
    with_tiebreaker = materialize(
        messages.withColumn("copy", F.monotonically_increasing_id())
    )
    return number_rows(with_tiebreaker, ["conv_id"], [*order_by, "copy"], "position")
