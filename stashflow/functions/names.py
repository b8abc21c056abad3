"""Display names: join name and type and strip the three-tag markup prefix."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Three adjacent markup tags, each extended as far as it goes ('.' stops at line
# breaks); the text after the leftmost such match is the display name.
MARKUP_PREFIX = r"<<set:.+>><<set:.+>><<set:.+>>((?s:.*))"


def clean_name(name="name", type_line="typeLine") -> Column:
    """``name + ' ' + typeLine`` with the markup prefix removed.

    Nothing is trimmed, so an empty name leaves a leading space; when both
    parts carry markup the greedy match swallows the name. Without a match, or
    with nothing after it, the joined text is returned whole.
    """
    n = F.col(name) if isinstance(name, str) else name
    t = F.col(type_line) if isinstance(type_line, str) else type_line
    raw = F.concat(F.coalesce(n, F.lit("")), F.lit(" "), t)
    rest = F.regexp_extract(raw, MARKUP_PREFIX, 1)
    return F.when(rest != "", rest).otherwise(raw)
