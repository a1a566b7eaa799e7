"""Array expressions over id lists.

Each is a single pass of built-in array functions (filter, distinct, sort), so the
cost stays O(L log L) in the list length even for very long lists.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_friends(friends: Column, user_id: Column) -> Column:
    """A friend list as an ascending set: repeats, nulls and the user's own id removed.

    A null list stays null.
    """
    return F.array_sort(F.array_distinct(F.filter(friends, lambda x: x.isNotNull() & (x != user_id))))
