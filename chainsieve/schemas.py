"""Explicit schemas for the input tables and for records shared across jobs."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
UTC_TIME = TimestampNTZType()
# Wei amounts overflow a signed 64-bit integer at about 9.2 ETH.
WEI = DecimalType(38, 0)


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns``."""
    base_fields = [field for base in base_schemas for field in base.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


TRANSACTION = build_schema(
    hash=STRING,
    from_address=STRING,
    to_address=STRING,
    value=WEI,
    gas_price=LONG,
    gas_used=LONG,
    block_number=LONG,
    timestamp=LONG,
    nonce=LONG,
    input=STRING,
)

SECURED_TRANSACTION = build_schema(TRANSACTION, audit_hash=STRING, encrypted_at=STRING)

# A transaction nested in a block, as returned by a node.
NODE_TRANSACTION = (
    StructType()
    .add("hash", STRING)
    .add("from", STRING)
    .add("to", STRING)
    .add("value", WEI)
    .add("gasPrice", LONG)
    .add("gas", LONG)
    .add("nonce", LONG)
    .add("input", STRING)
)

BLOCK_HEADER = build_schema(
    number=LONG, hash=STRING, timestamp=LONG, gas_limit=LONG, gas_used=LONG
)

BLOCK = build_schema(BLOCK_HEADER, transactions=ArrayType(NODE_TRANSACTION))

RECEIPT = build_schema(
    transaction_hash=STRING,
    gas_used=LONG,
    status=INT,
    logs=ArrayType(STRING),
    fetched_at=UTC_TIME,
)

BALANCE_SNAPSHOT = build_schema(address=STRING, balance=WEI, fetched_at=UTC_TIME)

MESSAGE = build_schema(message_id=LONG, received_at=UTC_TIME, payload=STRING)

# Unlike transactions, requests express value in ETH and gas price in Gwei.
SCORING_REQUEST = build_schema(
    request_id=LONG,
    transaction_hash=STRING,
    from_address=STRING,
    to_address=STRING,
    value=DOUBLE,
    gas_price=DOUBLE,
    gas_used=DOUBLE,
    block_number=LONG,
    timestamp=LONG,
    nonce=LONG,
    input_data=STRING,
)

IDENTIFIERS = ("transaction_hash", "from_address", "to_address")

FEATURES = build_schema(
    transaction_hash=STRING,
    from_address=STRING,
    to_address=STRING,
    transaction_amount=DOUBLE,
    gas_price=DOUBLE,
    gas_used=DOUBLE,
    block_time=DOUBLE,
    is_contract_interaction=BOOLEAN,
    input_data_length=LONG,
    gas_efficiency=DOUBLE,
    value_usd=DOUBLE,
    sender_total_sent=DOUBLE,
    sender_transaction_count=LONG,
    sender_avg_transaction_value=DOUBLE,
    sender_unique_recipients=LONG,
    sender_account_age_hours=DOUBLE,
    receiver_total_received=DOUBLE,
    receiver_unique_senders=LONG,
    network_avg_gas_price=DOUBLE,
    network_transaction_frequency=DOUBLE,
    network_contract_interaction_rate=DOUBLE,
    gas_price_anomaly=DOUBLE,
    transaction_value_anomaly=DOUBLE,
    sender_to_receiver_ratio=DOUBLE,
    transaction_frequency_anomaly=DOUBLE,
    risk_score=DOUBLE,
)

ADDRESS_PROFILE = build_schema(
    address=STRING,
    total_sent=DOUBLE,
    transaction_count=LONG,
    avg_transaction_value=DOUBLE,
    max_transaction_value=DOUBLE,
    min_transaction_value=DOUBLE,
    first_transaction_time=LONG,
    last_transaction_time=LONG,
    unique_recipients_count=LONG,
    total_received=DOUBLE,
    unique_senders_count=LONG,
)

NETWORK_PROFILE = build_schema(
    avg_gas_price=DOUBLE,
    max_gas_price=DOUBLE,
    min_gas_price=DOUBLE,
    gas_price_std=DOUBLE,
    total_transaction_volume=DOUBLE,
    avg_transaction_value=DOUBLE,
    max_transaction_value=DOUBLE,
    transaction_value_std=DOUBLE,
    transaction_frequency=DOUBLE,
    time_span_hours=DOUBLE,
    avg_gas_used=DOUBLE,
    total_gas_used=LONG,
    contract_interaction_rate=DOUBLE,
)

RUN_METADATA = build_schema(
    build_schema(
        total_transactions=LONG,
        processed_transactions=LONG,
        feature_count=INT,
        address_count=LONG,
    ),
    NETWORK_PROFILE,
)

PREDICTION_LOG = build_schema(
    log_id=LONG,
    timestamp=UTC_TIME,
    transaction_hash=STRING,
    from_address=STRING,
    to_address=STRING,
    value_eth=DOUBLE,
    gas_price=DOUBLE,
    gas_used=DOUBLE,
    block_number=LONG,
    fraud_score=DOUBLE,
    model_version=STRING,
    label=INT,
)

SERVICE_LOG = build_schema(line_id=LONG, line=STRING)

MODEL_METRICS = build_schema(
    accuracy=DOUBLE, precision=DOUBLE, recall=DOUBLE, f1_score=DOUBLE, auc=DOUBLE
)

MODEL_REGISTRY = build_schema(
    version=STRING,
    algorithm=STRING,
    training_date=UTC_TIME,
    feature_names=ArrayType(STRING),
    train_samples=LONG,
    train_metrics=MODEL_METRICS,
    validation_metrics=MODEL_METRICS,
    change_reason=STRING,
)

# Columns common to all audit events, followed by those for predictions, model changes, data accesses and
# security events. Columns that belong to other event types are null.
AUDIT_EVENT = build_schema(
    build_schema(
        event_type=STRING,
        event_id=STRING,
        event_time=UTC_TIME,
        model_version=STRING,
        user_id=STRING,
    ),
    build_schema(
        request_id=LONG,
        prediction_id=STRING,
        input_data=STRING,
        risk_score=DOUBLE,
        prediction=INT,
        confidence=DOUBLE,
    ),
    build_schema(MODEL_METRICS, old_version=STRING, change_reason=STRING),
    build_schema(data_type=STRING, access_reason=STRING, data_size=LONG),
    build_schema(severity=STRING, description=STRING),
)
