"""Texts rendered for users: purchase whispers and topic message keys."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# The whisper a buyer sends; nulls print as the text null.
PURCHASE_TEMPLATE = ("@%s Hi, I would like to buy your %s listed for %s in %s "
                     "(stash tab %s; position: left %s, top %s)")


def purchase_message(account="accountName", clean="cleanName", note="note",
                     league="league", stash="stashName", x="x", y="y") -> Column:
    cols = [F.col(c) if isinstance(c, str) else c for c in (account, clean, note, league, stash, x, y)]
    return F.format_string(PURCHASE_TEMPLATE, *cols)


def message_key(fetched_at="fetched_at", next_change_id="next_change_id") -> Column:
    """Topic key: fetch time as dd/MM/yy HH:mm:ss (UTC) followed by the next cursor."""
    ts = F.col(fetched_at) if isinstance(fetched_at, str) else fetched_at
    nxt = F.col(next_change_id) if isinstance(next_change_id, str) else next_change_id
    utc = F.to_utc_timestamp(ts, F.current_timezone())
    return F.concat(F.date_format(utc, "dd/MM/yy HH:mm:ss"), nxt)
