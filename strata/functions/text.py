"""Text expressions on customer records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def email_domain(email: Column | str) -> Column:
    """The mail domain: the second ``@``-separated piece of the address.

    ``a@b.c`` gives ``b.c``, ``a@b@c`` gives ``b`` and ``a@`` gives the empty string.
    An address without ``@`` and a NULL address give NULL instead of an error, because
    ``get`` is out-of-range safe where ``getItem`` fails under ANSI mode.  Case, spaces
    and accents are kept as sent.
    """
    col = F.col(email) if isinstance(email, str) else email
    return F.get(F.split(col, "@"), 1)


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, one space, last name, as stored; NULL when either part is NULL.

    ``concat`` (not ``concat_ws``) keeps the NULL, so a half-known name stays unknown.
    """
    first_c = F.col(first) if isinstance(first, str) else first
    last_c = F.col(last) if isinstance(last, str) else last
    return F.concat(first_c, F.lit(" "), last_c)
