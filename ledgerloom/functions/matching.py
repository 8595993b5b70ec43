"""Case-insensitive keyword matching."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from ledgerloom.functions.expressions import sql_list, sql_text


@dataclass(frozen=True)
class Keywords:
    """Search terms, grouped by match type.

    anywhere  substring match, including inside a longer word
    words     whole-word match, bounded by two spaces or by a space and the start or end of the text;
              a text consisting only of the word does not match
    prefixes  match at the start of the text
    patterns  match against the entire text, with ``%`` as a wildcard for any characters

    All other characters in any term are matched literally.
    """

    anywhere: Sequence[str] = ()
    words: Sequence[str] = ()
    prefixes: Sequence[str] = ()
    patterns: Sequence[str] = ()

    def found_in(self, lowercase_text: str) -> str:
        """Build a SQL condition that matches any term in a lowercase text column; null for null input.

        LIKE is faster than a regex for substring terms. For whole words a regex is faster, since
        a single alternation tries all the words only after a space.
        """
        like_patterns = [
            *(f"%{_escape_like(term)}%" for term in self.anywhere),
            *(f"{_escape_like(term)}%" for term in self.prefixes),
        ]
        regexes = [wildcard_to_regex(term) for term in self.patterns]
        if self.words:
            word_pattern = "|".join(re.escape(term.lower()) for term in self.words)
            regexes.append(rf"\A(?:{word_pattern}) | (?:{word_pattern})(?: |\z)")
        conditions = (
            [f"{lowercase_text} LIKE ANY {sql_list(like_patterns)}"]
            if like_patterns
            else []
        )
        conditions += [f"{lowercase_text} RLIKE {sql_text(regex)}" for regex in regexes]
        return f"({' OR '.join(conditions) or 'false'})"


def contains_wildcard_term(text: str, term: str) -> str:
    """Build a case-insensitive SQL check that column ``text`` contains column ``term``; ``%`` and ``_`` are wildcards.

    Lowercasing is context-dependent and can change string length, so non-ASCII text is compared character by
    character with a regex. That regex is compiled per row, so ASCII input without wildcards uses substring search.
    """
    any_chars = sql_text(r"\E)(?>.*?\Q")
    any_single_char = sql_text(r"\E.\Q")
    prefix = sql_text(r"(?isu)\A(?>.*?\Q")
    suffix = sql_text(r"\E)")
    # Lowercase E so that a backslash in the term cannot form \E and end the regex quoting early.
    quoted = f"replace(replace(replace({term}, 'E', 'e'), '%', {any_chars}), '_', {any_single_char})"
    is_ascii = " AND ".join(
        f"octet_length({column}) = length({column})" for column in (term, text)
    )
    return f"""IF({is_ascii} AND NOT contains({term}, '%') AND NOT contains({term}, '_'),
                  contains(lower({text}), lower({term})), {text} RLIKE concat({prefix}, {quoted}, {suffix}))"""


def _escape_like(term: str) -> str:
    return re.sub(r"([\\%_])", r"\\\1", term.lower())


def wildcard_to_regex(pattern: str) -> str:
    """Convert a ``%`` wildcard pattern to a regex. Inner segments use atomic groups to avoid backtracking."""
    first, *rest = map(re.escape, pattern.lower().split("%"))
    inner = "".join(f"(?>.*?{segment})" for segment in rest[:-1])
    return rf"(?s)\A{first}{inner}{'.*' + rest[-1] if rest else ''}\z"
