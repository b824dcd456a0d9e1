"""Field names and Spark types of the transaction record and its derivatives."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven fields of a transaction, in the order the upload files and the
# message producer use them.  Spelling is part of the wire format:
# ``oldbalanceOrg`` has no "i", ``newbalanceOrig`` has one.
TRANSACTION_FIELDS: list[tuple[str, T.DataType]] = [
    ("step", T.IntegerType()),
    ("type", T.StringType()),
    ("amount", T.DoubleType()),
    ("nameOrig", T.StringType()),
    ("oldbalanceOrg", T.DoubleType()),
    ("newbalanceOrig", T.DoubleType()),
    ("nameDest", T.StringType()),
    ("oldbalanceDest", T.DoubleType()),
    ("newbalanceDest", T.DoubleType()),
    ("isFraud", T.IntegerType()),
    ("isFlaggedFraud", T.IntegerType()),
]
FIELD_NAMES = [name for name, _ in TRANSACTION_FIELDS]
INT_FIELDS = [n for n, t in TRANSACTION_FIELDS if isinstance(t, T.IntegerType)]
DOUBLE_FIELDS = [n for n, t in TRANSACTION_FIELDS if isinstance(t, T.DoubleType)]
STRING_FIELDS = [n for n, t in TRANSACTION_FIELDS if isinstance(t, T.StringType)]

BALANCE_FIELDS = ["oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"]
LABEL = "isFraud"
ID = "txn_id"
EVENT_TIME = "event_time"

# History rows: a load id and the event time, then the eleven fields.
HISTORY_COLUMNS = [ID, EVENT_TIME] + FIELD_NAMES

HISTORY_SCHEMA = T.StructType(
    [T.StructField(ID, T.LongType()), T.StructField(EVENT_TIME, T.TimestampType())]
    + [T.StructField(n, t) for n, t in TRANSACTION_FIELDS]
)

# A JSON message on the transaction topic: the eleven fields plus the id and
# the event time as an ISO-8601 string.
MESSAGE_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in TRANSACTION_FIELDS]
    + [T.StructField(ID, T.LongType()), T.StructField(EVENT_TIME, T.TimestampType())]
)

# Records of a message topic, as a Kafka source or a recorded topic delivers them.
TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("topic_offset", T.LongType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# Feature sets.  ``balance`` is what the scoring stream computes per message;
# ``account`` adds per-account history statistics and one-hot types.
BALANCE_FEATURES = ["amount", "balance_change_orig", "balance_change_dest"]

# The five transaction categories of the source system, in sorted order; the
# account feature set has one indicator column per category.
STANDARD_TYPES = ["CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER"]

ACCOUNT_NUMERIC_FEATURES = [
    "step",
    "amount",
    "oldbalanceOrg",
    "newbalanceOrig",
    "oldbalanceDest",
    "newbalanceDest",
    "orig_freq",
    "dest_freq",
    "mean_orig",
    "mean_dest",
]
ACCOUNT_FEATURES = ACCOUNT_NUMERIC_FEATURES + [f"type_{t}" for t in STANDARD_TYPES]

# A prediction as it is stored.
PREDICTION_COLUMNS = [ID, "step", "amount", "is_fraud", "prediction"]
