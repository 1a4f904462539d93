"""Rules for identifying owned-channel traffic and classifying it by channel."""

from __future__ import annotations

from dataclasses import dataclass

from marketloom.functions.expressions import any_of, case_when, literal

NAMES, MEDIUM = ("campaign", "term"), ("medium",)
# Helper columns required by the rule expressions, mapped to the SQL that derives them from a session.
LOWERCASE_FIELDS = {
    f"_{name}": f"lower(coalesce({name}, ''))" for name in NAMES + MEDIUM
}


@dataclass(frozen=True)
class KeywordCondition:
    """Case-insensitive substring match of any of ``words`` in any of ``fields``; a prefix match if ``leading``."""

    words: tuple[str, ...]
    fields: tuple[str, ...] = NAMES + MEDIUM
    leading: bool = False

    def is_present(self) -> str:
        """Return the condition as a SQL predicate."""
        match_function = "startswith" if self.leading else "contains"
        return any_of(
            f"{match_function}(_{name}, {literal(word.lower())})"
            for name in self.fields
            for word in self.words
        )


@dataclass(frozen=True)
class ChannelRules:
    """Ordered rules that assign a session the channel of the first matching condition in ``channels``.

    If ``required`` is non-empty, at least one of its conditions must also match. The send ID comes from the campaign,
    or from the term if any ``send_in_term`` condition matches.
    """

    channels: tuple[tuple[str, KeywordCondition], ...]
    required: tuple[KeywordCondition, ...] = ()
    send_in_term: tuple[KeywordCondition, ...] = ()

    def channel(self) -> str:
        """Return a SQL expression for the session's channel, which is null outside the owned channels."""
        channel_expr = case_when(
            (
                (condition.is_present(), literal(name))
                for name, condition in self.channels
            ),
            "string(NULL)",
        )
        return (
            f"if({any_of(map(KeywordCondition.is_present, self.required))}, {channel_expr}, NULL)"
            if self.required
            else channel_expr
        )

    def term_names_send(self) -> str:
        """Return a SQL predicate for whether the send ID comes from the session's term."""
        return any_of(map(KeywordCondition.is_present, self.send_in_term))


_MESSENGER_KEYWORDS = ("talk", "tlk")
_MESSENGER_LINK_CONDITIONS = (
    KeywordCondition(("talk",)),
    KeywordCondition(("tlk",), NAMES, leading=True),
    KeywordCondition(("tlk",), MEDIUM),
)

# A channel keyword must prefix the campaign or term, or occur in the medium; a match anywhere then sets the channel.
CAMPAIGN_FIRST = ChannelRules(
    channels=(
        ("LMS", KeywordCondition(("lms",))),
        ("EDM", KeywordCondition(("edm",))),
        ("EDM", KeywordCondition(("email",), MEDIUM)),
        ("TALK", KeywordCondition(_MESSENGER_KEYWORDS)),
    ),
    required=(
        KeywordCondition(("lms", "edm", *_MESSENGER_KEYWORDS), NAMES, leading=True),
        KeywordCondition(("lms", "edm", "email", *_MESSENGER_KEYWORDS), MEDIUM),
    ),
    send_in_term=_MESSENGER_LINK_CONDITIONS,
)
# Match on the medium first, then fall back to a keyword anywhere in the campaign or term.
MEDIUM_FIRST = ChannelRules(
    channels=tuple(
        (channel, KeywordCondition(words, fields))
        for fields in (MEDIUM, NAMES)
        for channel, words in (
            ("TALK", _MESSENGER_KEYWORDS),
            ("LMS", ("lms",)),
            ("EDM", ("edm", "email")),
        )
    ),
    send_in_term=_MESSENGER_LINK_CONDITIONS,
)
