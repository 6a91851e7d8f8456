"""Explicit schemas of every table the engine reads or writes.

Reading with a declared schema (never inference) keeps plans stable, lets the
Parquet scan prune columns and push filters, and makes a malformed extract fail
at the boundary instead of deep inside a job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
B = T.BooleanType()
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CONTRACT = _struct(
    ("ExternalId", S),
    ("StartDate", TS),
    ("EndDate", TS),
    ("Department", _struct(("DisplayName", S), ("ExternalId", S))),
    ("Title", _struct(("Name", S), ("ExternalId", S), ("Code", S))),
)

PERSONS = _struct(
    ("ExternalId", S),
    ("DisplayName", S),
    ("Source", _struct(("DisplayName", S))),
    (
        "Name",
        _struct(
            ("NickName", S),
            ("FamilyNamePrefix", S),
            ("FamilyName", S),
            ("FamilyNamePartnerPrefix", S),
            ("FamilyNamePartner", S),
            ("Convention", S),
        ),
    ),
    ("Contact", _struct(("Business", _struct(("Phone", _struct(("Fixed", S))))))),
    ("PrimaryContract", CONTRACT),
    ("Contracts", T.ArrayType(CONTRACT, True)),
)

USERS = _struct(
    ("id_user", L),
    ("name", S),
    ("Title", S),
    ("FirstName", S),
    ("LastName", S),
    ("Dummy2", S),
    ("dtActivation", TS),
    ("dtExpiration", TS),
    ("MobileAppType", I),
)

USERS_EXT = _struct(("id_user", L), ("ExtID", S))
ACCESS_GROUPS = _struct(("id_group", L), ("name", S), ("type", I), ("status", I), ("Description", S))
GROUPS_EXT = _struct(("id_group", L), ("ExtID", S))
ZONES = _struct(("id_zone", L), ("Name", S), ("Description", S), ("ExtZoneID", S))
USERS_GROUPS = _struct(("id_user", L), ("id_group", L), ("ManagedByDBSync", B))
USERS_ZONES = _struct(("id_user", L), ("id_zone", L), ("ManagedByDBSync", B))

REQUESTS = _struct(
    ("request_id", L),
    ("seq", L),
    ("ts", TS),
    ("op", S),
    ("person_id", S),
    ("account_ref", S),
    ("permission_kind", S),
    ("permission_id", S),
    ("origin", S),
    ("dry_run", B),
)

EVALUATION = _struct(
    ("Person", S), ("System", S), ("Operation", S), ("Type", S), ("EntitlementName", S)
)


@dataclass(frozen=True)
class StagingColumn:
    """One column of the staging outbox: type, size limit, NOT NULL rule and default."""

    name: str
    dtype: T.DataType
    max_length: int | None = None
    nullable: bool = True
    default: object = None


# The staging outbox, in the column order its consumer expects. Lengths, NOT NULL
# rules and defaults are those of the staging table's DDL; "AS_OF" marks the
# default that is the time of the write.
STAGING_COLUMNS: tuple[StagingColumn, ...] = (
    StagingColumn("pending", I, nullable=False, default=1),
    StagingColumn("ProcessedDateTime", TS, nullable=False, default="AS_OF"),
    StagingColumn("ErrorCode", I, nullable=False, default=0),
    StagingColumn("ErrorMessage", S, 512),
    StagingColumn("Action", I, nullable=False, default=3),
    StagingColumn("ExtID", S, 32, nullable=False),
    StagingColumn("dtActivation", TS, nullable=False),
    StagingColumn("dtExpiration", TS),
    StagingColumn("FirstName", S, 40),
    StagingColumn("LastName", S, 50),
    StagingColumn("Dummy1", S, 40),
    StagingColumn("Dummy2", S, 40),
    StagingColumn("Dummy3", S, 40),
    StagingColumn("Dummy4", S, 40),
    StagingColumn("Dummy5", S, 40),
    StagingColumn("PhoneNumber", S, 50),
    StagingColumn("ExtZoneIDList", S, 1024),
    StagingColumn("ExtDoorIDList", S, 1024),
    StagingColumn("ExtAccessLevelIDList", S, 1024),
    StagingColumn("Title", S, 10),
    StagingColumn("office", B, nullable=False, default=False),
    StagingColumn("Privacy", B, nullable=False, default=False),
    StagingColumn("AuditOpenings", B, nullable=False, default=False),
    StagingColumn("ExtendedOpeningTime", B, nullable=False, default=False),
    StagingColumn("AntipassbackEnabled", B, nullable=False, default=False),
    StagingColumn("MobileAppType", I, nullable=False, default=0),
    StagingColumn("UseLockCalendar", B, nullable=False, default=False),
    StagingColumn("CalendarID", I, default=0),
    StagingColumn("AutoKeyEdit_ROMCode", S, 32),
    StagingColumn("STKE_Period", I, default=30),
    StagingColumn("STKE_UnitOfPeriod", I, default=0),
    StagingColumn("PIN_Code", S, 8),
    StagingColumn("WiegandCode", S, 32),
    StagingColumn("NewKeyIsCancellableThroughBL", B, nullable=False, default=True),
    StagingColumn("PictureFileName", S, 255),
    StagingColumn("AuthorizationCodeList", S, 1024),
    StagingColumn("ExtLimitedOccupancyGroupID", S, 40),
)

STAGING_NAMES: tuple[str, ...] = tuple(c.name for c in STAGING_COLUMNS)
STAGING_BY_NAME: dict[str, StagingColumn] = {c.name: c for c in STAGING_COLUMNS}
STAGING = T.StructType([T.StructField(c.name, c.dtype, True) for c in STAGING_COLUMNS])

# The staging outbox's own bookkeeping: the pending flag and the three columns
# the consumer writes back. Jobs never compare them and never overwrite the
# consumer's feedback on an existing row.
FEEDBACK_COLUMNS: tuple[str, ...] = ("ProcessedDateTime", "ErrorCode", "ErrorMessage")

# Columns a field mapping may set; the key and the bookkeeping are the jobs' own.
MAPPABLE_NAMES: tuple[str, ...] = tuple(n for n in STAGING_NAMES if n not in ("ExtID", "pending", *FEEDBACK_COLUMNS))

TABLES: dict[str, T.StructType] = {
    "persons": PERSONS,
    "users": USERS,
    "users_ext": USERS_EXT,
    "access_groups": ACCESS_GROUPS,
    "groups_ext": GROUPS_EXT,
    "zones": ZONES,
    "users_groups": USERS_GROUPS,
    "users_zones": USERS_ZONES,
    "staging": STAGING,
    "requests": REQUESTS,
    "evaluation": EVALUATION,
}
