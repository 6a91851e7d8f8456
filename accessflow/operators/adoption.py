"""Target accounts that staging does not hold yet, as the rows that would hold them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accessflow.functions import dates as D
from accessflow.functions.keys import match_key
from accessflow.functions.lists import to_text
from accessflow.operators import correlate as C
from accessflow.operators import mapping as M

ACCOUNT_STATE = ("ExtID", "dtActivation", "dtExpiration", "MobileAppType")


def id_lists(memberships: DataFrame, names: DataFrame, owners: DataFrame, owner: str, column: str) -> DataFrame:
    """Per ``owner``: the external ids that the memberships of its accounts give, as a staging list.

    ``memberships`` has id_user and id, ``names`` id and name, ``owners`` the
    owner and id_user. Ids come once, in code point order. Owners without any are left out.
    """
    held = memberships.join(owners.select("id_user", F.col(owner).alias("_owner")).distinct(), "id_user")
    named = held.join(names.where(F.col("name") != ""), "id")
    return named.groupBy(F.col("_owner").alias(owner)).agg(to_text(F.array_sort(F.collect_set("name"))).alias(column))


def adoptable_accounts(persons: DataFrame, accounts: DataFrame, staging: DataFrame,
                       spec: M.MappingSpec = M.MappingSpec()) -> DataFrame:
    """People's single accounts that have an external id which staging lacks.

    Validity and app type are the target's own, in staging's terms, so that the
    next synchronisation leaves them as they are. The other columns are those
    an update maps.
    """
    people = M.mapped_persons(persons, _mapped=M.update_columns(spec))
    staged = staging.select(match_key("ExtID").alias("_ref")).where(F.col("_ref").isNotNull()).distinct()
    owned = C.match_accounts(people, accounts, ACCOUNT_STATE).where("match_count = 1").select(
        "ExternalId", "_mapped", "_account.*").withColumn("_ref", match_key("ExtID"))
    missing = owned.where(F.col("_ref").isNotNull()).join(staged, "_ref", "left_anti")
    own = {
        "ExtID": F.col("ExtID"),
        "dtActivation": F.coalesce("dtActivation", D.ts_ntz(D.NOT_YET_ACTIVE)),
        "dtExpiration": D.stored_expiration(F.col("dtExpiration")),
        "MobileAppType": F.greatest(F.col("MobileAppType") - 1, F.lit(0)),
    }
    return missing.select("ExternalId", "id_user", *[v.alias(n) for n, v in own.items()],
                          *[F.col("_mapped")[n].alias(n) for n in M.update_columns(spec) if n not in own])
