"""Record and table schemas, and column names shared across jobs."""

SENSOR_KEYS = ("device", "sensor_id")
TIME = "sensor_timestamp"
VALUE = "sensor_energy_value"
PREDICTION = "sensor_energy_value_prediction"
CREATION_TIME = "message_creation_time"

# JSON message fields. The sensor timestamp is in epoch seconds; the message creation time is in
# epoch milliseconds.
SENSOR_RECORD = {
    "sensor_id": "bigint",
    VALUE: "double",
    TIME: "bigint",
    CREATION_TIME: "bigint",
}
USER_RECORD = {"name": "string", "age": "int", "salary": "int"}
CORE_SENSOR_FIELDS = ("sensor_id", VALUE, TIME)

SCALER_TYPE = "struct<data_min: double, data_max: double>"

READINGS_SCHEMA = """
    arrival_seq bigint, device string, arrival_ms bigint, sensor_id bigint,
    sensor_energy_value double, sensor_timestamp bigint, message_creation_time bigint
"""
SENSOR_MESSAGES_SCHEMA = (
    "message_id bigint, device string, arrival_ms bigint, payload string"
)
APPLIANCE_MESSAGES_SCHEMA = "message_id bigint, topic string, payload binary"
USER_MESSAGES_SCHEMA = "message_id bigint, payload string"
TEXT_MESSAGES_SCHEMA = "doc_id bigint, text string"
LINES_SCHEMA = "device string, line_no bigint, line_text string"
ACTUALS_SCHEMA = """
    actual_id bigint, device string, sensor_id bigint, sensor_timestamp timestamp,
    sensor_energy_value double, message_delay double
"""
FORECASTS_SCHEMA = """
    forecast_id bigint, device string, sensor_id bigint, sensor_timestamp timestamp,
    sensor_energy_value_prediction double
"""
MODELS_SCHEMA = f"""
    model_id bigint, bucket_name string, device string, sensor_id bigint, model_version string,
    uploaded_at timestamp, scaler {SCALER_TYPE}, weights array<double>, intercept double
"""
NETWORKS_SCHEMA = f"""
    network_id bigint, device string, sensor_id bigint, uploaded_at timestamp, scaler {SCALER_TYPE},
    kernel array<float>, recurrent_kernel array<float>, bias array<float>,
    dense_weights array<float>, dense_bias float
"""
VERSIONED_NETWORKS_SCHEMA = (
    f"{NETWORKS_SCHEMA}, bucket_name string, model_version string"
)

INPUT_TABLE_SCHEMAS = {
    "readings": READINGS_SCHEMA,
    "sensor_messages": SENSOR_MESSAGES_SCHEMA,
    "appliance_messages": APPLIANCE_MESSAGES_SCHEMA,
    "user_messages": USER_MESSAGES_SCHEMA,
    "documents": TEXT_MESSAGES_SCHEMA,
    "device_csv_lines": LINES_SCHEMA,
    "batch_csv_lines": LINES_SCHEMA,
    "legacy_csv_lines": LINES_SCHEMA,
    "actual_values": ACTUALS_SCHEMA,
    "forecast_values": FORECASTS_SCHEMA,
    "model_store": MODELS_SCHEMA,
    "lstm_models": NETWORKS_SCHEMA,
    "lstm_store": VERSIONED_NETWORKS_SCHEMA,
}
