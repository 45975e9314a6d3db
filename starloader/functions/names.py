"""Legal column names from arbitrary document field names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anything that is not a Unicode letter, a Unicode digit or an underscore.
NOT_WORD = r"[^\p{L}\p{Nd}_]"
LEADING_DIGIT = r"^\p{Nd}"


def sanitize_name(name: Column) -> Column:
    """Replace each non-word character by ``_`` and prefix ``_`` before a leading digit.

    Case is kept: ``1st_contact`` gives ``_1st_contact``, ``e-mail`` gives
    ``e_mail`` and ``naïve`` stays ``naïve``.
    """
    replaced = F.regexp_replace(name, NOT_WORD, "_")
    return F.when(replaced.rlike(LEADING_DIGIT), F.concat(F.lit("_"), replaced)).otherwise(replaced)
