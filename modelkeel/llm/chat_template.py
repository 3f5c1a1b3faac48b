"""DataFrame expressions that format canonical chat turns as training text with a loss mask, and parse them back."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    array_remove,
    coalesce,
    concat,
    get,
    lit,
    log2,
    octet_length,
    replace,
    sequence,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
    zip_with,
)

from modelkeel.functions.columns import evaluate_once
from modelkeel.llm.frames import let, with_isolated_columns

_ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    r"""Template that formats each turn as ``opening``, role, ``separator``, text, ``closing`` and a newline.

    Control strings are escaped so that message text cannot inject a turn: a backslash becomes ``\0``, ``opening``
    becomes ``\1``, ``closing`` becomes ``\2``, and the ``reserved`` strings, such as a tokenizer's EOS token, take the
    next digits. In roles, the separator is also escaped. The loss mask covers the text of turns in ``trained_roles``.
    """

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        controls = self._role_controls[1:]
        if len(controls) > 9 or any(
            not control or _ESCAPE in control or control[0].isdigit()
            for control in controls
        ):
            raise ValueError(
                "up to nine control strings can be escaped, none with a backslash or a leading digit"
            )
        for delimiter in (self.separator, self.closing):
            if any(
                delimiter.startswith(delimiter[i:]) for i in range(1, len(delimiter))
            ):
                raise ValueError(
                    f"{delimiter!r} ends the way it begins, so its place after a text could be mistaken"
                )

    def format(self, conversations: DataFrame) -> DataFrame:
        """Replace ``turns`` with ``formatted`` text and its ``loss_spans`` (0-based start and length in UTF-8 bytes).

        Empty ``turns`` produce an empty string, and null ``turns`` produce null. A null role or text is treated as
        empty. Rows are formatted independently, so duplicates are preserved and empty input yields empty output. Other
        columns pass through unless an output column has the same name.
        """
        return with_isolated_columns(conversations, ["turns"], self._format)

    def _format(self, conversations: DataFrame) -> DataFrame:
        def render_turn(turn: Column) -> Column:
            role = _escape(turn["role"], self._role_controls)
            return struct(
                concat(lit(self.opening), role, lit(self.separator)).alias("head"),
                _escape(turn["text"], self._text_controls).alias("body"),
                turn["role"].isin(*self.trained_roles).alias("is_trained"),
            )

        def build_loss_span(turn: Column, end: Column) -> Column:
            length = octet_length(turn["body"])
            start = end - len(self._ending.encode()) - length
            return when(
                turn["is_trained"], struct(start.alias("start"), length.alias("length"))
            )

        turn_texts = transform(
            "_written",
            lambda turn: concat(turn["head"], turn["body"], lit(self._ending)),
        )
        end_offsets = let(
            transform(turn_texts, lambda text: octet_length(text)), _prefix_sums
        )
        return (
            conversations.withColumn(
                "_written", evaluate_once(transform("turns", render_turn))
            )
            .withColumn("formatted", array_join(turn_texts, ""))
            .withColumn(
                "loss_spans",
                array_compact(zip_with("_written", end_offsets, build_loss_span)),
            )
            .drop("turns", "_written")
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text back into an array of turns."""

        def parse_turn(turn_text: Column) -> Column:
            content = substring(turn_text, len(self.opening) + 1, F.length(turn_text))
            role = substring_index(content, self.separator, 1)
            text = substring(
                content, F.length(role) + len(self.separator) + 1, F.length(turn_text)
            )
            role = _unescape(role, self._role_controls)
            text = _unescape(text, self._text_controls)
            return struct(role.alias("role"), text.alias("text"))

        return transform(
            array_remove(split(formatted, rf"\Q{self._ending}\E"), ""), parse_turn
        )

    def trained_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped text of all loss spans, concatenated without a separator."""

        def concat_spans(text_bytes: Column) -> Column:
            texts = transform(
                loss_spans,
                lambda span: substring(text_bytes, span["start"] + 1, span["length"]),
            )
            return array_join(texts.cast("array<string>"), "")

        return _unescape(
            let(formatted.cast("binary"), concat_spans), self._text_controls
        )

    @property
    def _ending(self) -> str:
        return self.closing + "\n"

    @property
    def _text_controls(self) -> tuple[str, ...]:
        return _ESCAPE, self.opening, self.closing, *self.reserved

    @property
    def _role_controls(self) -> tuple[str, ...]:
        return *self._text_controls, self.separator


def _escape(text: Column, controls: tuple[str, ...]) -> Column:
    text = coalesce(text, lit(""))
    for digit, control in enumerate(controls):
        text = replace(text, lit(control), lit(f"{_ESCAPE}{digit}"))
    return text


def _unescape(text: Column, controls: tuple[str, ...]) -> Column:
    for digit, control in reversed(list(enumerate(controls))):
        text = replace(text, lit(f"{_ESCAPE}{digit}"), lit(control))
    return text


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan. Appending one sum at a time would copy the array for each turn."""

    def scan_step(sums: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            sums, lambda value, i: value + coalesce(get(sums, i - stride), lit(0))
        )

    return aggregate(
        sequence(lit(0), log2(size(numbers) + 1).cast("int")), numbers, scan_step
    )
