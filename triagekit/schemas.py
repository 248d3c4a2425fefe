"""Shared schema definitions for all support desk records.

Timestamps are TIMESTAMP_NTZ values in UTC, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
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
TIMESTAMP_NTZ = TimestampNTZType()


def record(*bases: StructType, **fields: DataType) -> StructType:
    """Build a struct with the fields of ``bases`` followed by ``fields``, all nullable."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


def get_leaf_fields(schema: StructType) -> dict[str, StructField]:
    """Return the non-struct fields of a nested schema, keyed by dotted path, in declaration order."""
    leaf_fields = {}
    for field in schema:
        if isinstance(field.dataType, StructType):
            leaf_fields |= {
                f"{field.name}.{path}": leaf
                for path, leaf in get_leaf_fields(field.dataType).items()
            }
        else:
            leaf_fields[field.name] = field
    return leaf_fields


# Expected label values. These are not enforced upstream.
SUBMISSION_EVENT = "TicketSubmitted"
SENTIMENTS = ("MIXED", "NEGATIVE", "NEUTRAL", "POSITIVE")
PRIORITIES = ("HIGH", "MEDIUM", "NORMAL")
CRITERIA = (
    "contextual_relevance",
    "technical_accuracy",
    "professional_tone",
    "actionable_guidance",
)
ALL_CRITERIA_MET = "response_appropriateness"

# Maps each field of the nested score struct to its flattened column name.
SCORE_COLUMNS = {
    label.title(): f"sentiment_score_{label.lower()}" for label in SENTIMENTS
}

STREAM_RECORD = record(
    sequence_no=LONG, partition_key=STRING, arrived_at=TIMESTAMP_NTZ, payload=STRING
)

TICKET_DATA = record(
    subject=STRING,
    description=STRING,
    customer_contact_information=record(
        first_name=STRING,
        last_name=STRING,
        full_name=STRING,
        email=STRING,
        company=STRING,
    ),
    product_issue_information=record(product=STRING, issue_type=STRING),
)
ENVELOPE = record(
    eventName=STRING, ticketId=STRING, submittedAt=STRING, data=TICKET_DATA
)

SENTIMENT_SCORES = record(
    Mixed=DOUBLE, Negative=DOUBLE, Neutral=DOUBLE, Positive=DOUBLE
)
SENTIMENT_RESULT = record(Sentiment=STRING, SentimentScore=SENTIMENT_SCORES)
REPLY = record(
    statusCode=INT, response=STRING, priority=STRING, priority_reasoning=STRING
)

WORKFLOW_DOCUMENT = record(
    execution_id=LONG,
    processed_at=TIMESTAMP_NTZ,
    ticket=ENVELOPE,
    sentiment_result=SENTIMENT_RESULT,
    reply=REPLY,
)

CURRENT_TICKET = record(
    ticket_id=STRING,
    submitted_at=STRING,
    customer_name=STRING,
    customer_email=STRING,
    product=STRING,
    issue_type=STRING,
    subject=STRING,
    description=STRING,
    sentiment=STRING,
    sentiment_score=SENTIMENT_SCORES,
    response_text=STRING,
    priority=STRING,
    priority_reasoning=STRING,
)

PROCESSED_TICKET = record(
    ticket_id=STRING,
    submitted_at=TIMESTAMP_NTZ,
    customer_first_name=STRING,
    customer_last_name=STRING,
    customer_full_name=STRING,
    customer_email=STRING,
    product=STRING,
    issue_type=STRING,
    subject=STRING,
    description=STRING,
    response_text=STRING,
    sentiment=STRING,
    **dict.fromkeys(SCORE_COLUMNS.values(), DOUBLE),
    priority=STRING,
    priority_reasoning=STRING,
    processed_at=TIMESTAMP_NTZ,
)

# Schema from before the customer name was split into three columns. Both timestamps are stored as strings.
LEGACY_TICKET = record(
    ticket_id=STRING,
    submitted_at=STRING,
    customer_name=STRING,
    customer_email=STRING,
    product=STRING,
    issue_type=STRING,
    subject=STRING,
    description=STRING,
    sentiment=STRING,
    **dict.fromkeys(SCORE_COLUMNS.values(), DOUBLE),
    response_text=STRING,
    priority=STRING,
    priority_reasoning=STRING,
    processed_at=STRING,
)

# Warehouse table constraints: NOT NULL columns and the maximum length of each string column.
REQUIRED_COLUMNS = ("ticket_id", "submitted_at")
TEXT_LIMITS = {
    field.name: 50 for field in PROCESSED_TICKET if field.dataType == STRING
} | {
    "subject": 500,
    "description": 5000,
    "response_text": 5000,
    "sentiment": 20,
    "priority": 20,
    "priority_reasoning": 5000,
}

# Expected schemas for the "output" field of LLM responses. Generated tickets use TICKET_DATA.
REPLY_OUTPUT = record(
    customer_response=STRING, priority=STRING, priority_reasoning=STRING
)
GRADES = record(**dict.fromkeys(CRITERIA, BOOLEAN))

ARCHIVE_FILE = record(object_key=STRING, modified_at=TIMESTAMP_NTZ, body=STRING)
EXPORT_LINE = record(line_id=LONG, file_name=STRING, line_no=INT, line_text=STRING)
REPLY_GRADE = record(
    record(grade_id=LONG, ticket_id=STRING, graded_at=TIMESTAMP_NTZ), GRADES
)
ISSUE_SCENARIO = record(
    scenario_id=LONG,
    category=STRING,
    product=STRING,
    issue_type=STRING,
    playbook=ArrayType(STRING),
)
PRODUCT_TERM = record(term_id=LONG, product=STRING, term=STRING, unsafe=BOOLEAN)
SUBSCRIBER_LIST = record(list_id=LONG, team=STRING, emails=STRING)

MODEL_CALL = record(
    call_id=LONG,
    task=STRING,
    sequence_no=LONG,
    line_id=LONG,
    called_at=TIMESTAMP_NTZ,
    latency_ms=INT,
    input_tokens=INT,
    output_tokens=INT,
    error_code=STRING,
    completion=STRING,
)

WORKFLOW_RUN = record(
    run_id=LONG,
    workflow=STRING,
    ticket_id=STRING,
    started_at=TIMESTAMP_NTZ,
    finished_at=TIMESTAMP_NTZ,
    reported_at=TIMESTAMP_NTZ,
    status=STRING,
    failed_step=STRING,
)

NOTIFICATION = record(
    alert_id=STRING,
    kind=STRING,
    execution_id=LONG,
    ticket_id=STRING,
    workflow=STRING,
    raised_at=TIMESTAMP_NTZ,
    subject=STRING,
    message=STRING,
)

FAILURE = record(step=STRING, reason=STRING)
DEAD_LETTER = record(STREAM_RECORD, FAILURE)
