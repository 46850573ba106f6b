"""Build test events from `[user:]value@seconds[/ip]` specs, numbered in order starting from 1.

The value is an amount, or F for a failed login, S for a successful one and N for a null status.
"""

import re

from spoorwatch.sources.schemas import LOGIN, TRANSACTION
from tests.awkward_tables import write_parquet

_EVENT_REGEX = re.compile(r"(?:(\w+):)?([^@ ]+)@([\d.]+)(?:/(\w))?")
_STATUSES = {"F": "FAIL", "S": "SUCCESS", "N": None}
_IP_ADDRESSES = {"": "192.168.1.100", "b": "192.168.1.101", "x": "10.0.0.50"}


def _parse_events(spec, first_seq):
    for seq, (user, value, seconds, ip_alias) in enumerate(
        _EVENT_REGEX.findall(spec), first_seq
    ):
        yield seq, user or "u1", value, round(float(seconds) * 1000), ip_alias


def login_rows(spec, first_seq=1, delivery=1):
    return [
        (seq, user, _STATUSES[value], timestamp, _IP_ADDRESSES[ip_alias], delivery)
        for seq, user, value, timestamp, ip_alias in _parse_events(spec, first_seq)
    ]


def transaction_rows(spec, first_seq=1):
    return [
        (seq, user, float(value), "PAYMENT", timestamp)
        for seq, user, value, timestamp, _ in _parse_events(spec, first_seq)
    ]


def values(df, *columns):
    """Collect the given columns of a DataFrame as a sorted list of tuples."""
    return sorted(map(tuple, df.select(*columns).collect()))


class StreamInputFolder:
    """Input directory for a streaming file source. Sequence numbers continue across files."""

    def __init__(self, folder):
        folder.mkdir()
        self.folder = folder
        self.path = str(folder)
        self._next_seq = 1

    def add_logins(self, spec):
        self.add(LOGIN, login_rows(spec, self._next_seq))

    def add_transactions(self, spec):
        self.add(TRANSACTION, transaction_rows(spec, self._next_seq))

    def add(self, schema, rows):
        write_parquet(self.folder / "_incoming", schema, rows)
        (self.folder / "_incoming").rename(self.folder / f"{self._next_seq}.parquet")
        self._next_seq += len(rows)
