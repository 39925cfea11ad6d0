"""The collected log as a research data set that tells nothing about single people.

Users get pseudonyms, and queries that only a few people searched are held back, as
these may name someone.
"""

from __future__ import annotations

import hashlib
import hmac
import secrets

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchtally.plans.common import SQL_CLEANED_LOG, valid_log_records
from searchtally.session import run_dir

MIN_USERS = 5
SHORTEST_SECRET = 16


def pseudonym(userid: Column | str, secret: bytes) -> Column:
    """A keyed hash (HMAC-SHA256, as hexadecimal digits) of each user id; null stays null.

    Plain hashes can be undone by hashing every possible id; this one needs ``secret``,
    which travels inside the function, so that neither a plan nor an event log shows it.
    """
    if len(secret) < SHORTEST_SECRET:
        raise ValueError(f"the secret needs at least {SHORTEST_SECRET} bytes")

    @F.pandas_udf("string")
    def visitor(ids: pd.Series) -> pd.Series:
        places, distinct = pd.factorize(ids)
        hashed = [hmac.digest(secret, one, hashlib.sha256).hex() for one in distinct]
        return pd.Series([hashed[place] if place >= 0 else None for place in places], dtype=object)

    return visitor(F.col(userid).cast("binary") if isinstance(userid, str) else userid.cast("binary"))


def widely_searched(records: DataFrame, min_users: int = MIN_USERS) -> DataFrame:
    """The records whose ``searchname`` at least ``min_users`` distinct users searched.

    Users are made distinct before they are counted, so a query that a third of all
    records hold is counted in many tasks; its records then stay where the join's skew
    handling splits them.
    """
    users = records.select("searchname", "userid").distinct()
    wide = users.groupBy("searchname").agg(F.count("userid").alias("users")).filter(F.col("users") >= min_users)
    return records.join(wide, "searchname", "left_semi")


def releasable(records: DataFrame, secret: bytes, min_users: int = MIN_USERS) -> DataFrame:
    """``records`` (file_name, line_no and the six fields of a click) as they may be
    published: widely searched queries only, ``visitor`` for ``userid``, and addresses
    without their parameters, which can hold names and session keys."""
    address = F.split("cliurl", "[?#]", 2)[0]
    return widely_searched(records, min_users).select(
        "file_name", "line_no", "datetime", pseudonym("userid", secret).alias("visitor"), "searchname", "retorder", "cliorder",
        address.alias("cliurl"))


def publishable_search_log(spark: SparkSession, base: str, out: str | None = None, secret: bytes | None = None,
                           min_users: int = MIN_USERS) -> DataFrame:
    """Write the collectors' valid lines to ``out`` for publication, and read them back.

    Releases made with the same ``secret`` share their pseudonyms.  Without one, a key
    is drawn that nobody keeps, so that not even the publisher can undo them.
    """
    out = out or f"{run_dir(spark, 'release')}/search_log"
    releasable(valid_log_records(spark, base), secrets.token_bytes(32) if secret is None else secret, min_users).write.parquet(out)
    return spark.read.parquet(out)


# The released lines with the user id in place of the pseudonym.
RELEASED_LINES_SQL = f"""
WITH r AS (SELECT * FROM ({SQL_CLEANED_LOG}) WHERE len(fields) = 6)
SELECT file_name, line_no, fields[1] AS datetime, fields[2] AS userid, fields[3] AS searchname, fields[4] AS retorder,
       fields[5] AS cliorder, regexp_extract(fields[6], '^[^?#]*') AS cliurl
FROM r WHERE fields[3] IN (SELECT fields[3] FROM r GROUP BY fields[3] HAVING count(DISTINCT fields[2]) >= {MIN_USERS})
"""
