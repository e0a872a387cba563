"""Input table schemas, column groups and missing-value placeholders."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Missing-value placeholders for user attributes, the event log and the country code lookup, respectively.
UNKNOWN = "-unknown-"
NULL_TOKEN = "NULL"
OTHER = "other"

DESTINATION = "country_destination"
TEXT_ATTRIBUTES = (
    "gender",
    "signup_method",
    "language",
    "affiliate_channel",
    "first_affiliate_tracked",
    "signup_app",
    "first_device_type",
    "first_browser",
)
ACCOUNT_DATE_PARTS = ("account_year", "account_month", "account_day")
ACTIVITY_DATE_PARTS = ("timestamp_year", "timestamp_month", "timestamp_day")

# String columns that hold identifiers or dates, or that would leak the target.
NON_CATEGORICAL_COLUMNS = (
    "cohort",
    "id",
    "user_id",
    DESTINATION,
    "date_account_created",
    "date_first_booking",
)

# Event columns whose values are counted per user, and the two totals stored with those counts.
FAMILIES = ("action", "action_type", "action_detail", "device_type")
TOTAL = "total"
SECONDS = "secs_elapsed"
EVENT_COUNT = "num_of_action"


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TEST_USERS = _build_schema(
    id=StringType(),
    date_account_created=StringType(),
    timestamp_first_active=LongType(),
    date_first_booking=StringType(),
    gender=StringType(),
    age=DoubleType(),
    signup_method=StringType(),
    signup_flow=LongType(),
    language=StringType(),
    affiliate_channel=StringType(),
    first_affiliate_tracked=StringType(),
    signup_app=StringType(),
    first_device_type=StringType(),
    first_browser=StringType(),
)
TRAIN_USERS = StructType([*TEST_USERS, StructField(DESTINATION, StringType())])
SESSIONS = _build_schema(
    user_id=StringType(),
    action=StringType(),
    action_type=StringType(),
    action_detail=StringType(),
    device_type=StringType(),
    secs_elapsed=DoubleType(),
)
CSV_LINES = _build_schema(
    file_name=StringType(),
    line_no=LongType(),
    exported_at=TimestampNTZType(),
    line_text=StringType(),
)
CLASS_SCORES = _build_schema(
    id=StringType(),
    model=StringType(),
    fold=IntegerType(),
    label=IntegerType(),
    probability=ArrayType(DoubleType()),
)
CLASS_NAMES = _build_schema(class_code=LongType(), country=StringType())
JUDGED_LISTS = _build_schema(
    list_id=LongType(),
    relevance=ArrayType(IntegerType()),
    scores=ArrayType(DoubleType()),
)
COUNTRIES = _build_schema(
    entry_no=LongType(), alpha_2=StringType(), alpha_3=StringType()
)

TABLES = {
    "train_users": TRAIN_USERS,
    "test_users": TEST_USERS,
    "sessions": SESSIONS,
    "user_csv_lines": CSV_LINES,
    "session_csv_lines": CSV_LINES,
    "class_scores": CLASS_SCORES,
    "class_names": CLASS_NAMES,
    "judged_lists": JUDGED_LISTS,
    "countries": COUNTRIES,
}
MODEL_INPUTS = ("train_users", "test_users", "sessions")
