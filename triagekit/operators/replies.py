"""Draft first replies from playbooks and validate replies against the formatting guidelines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    nullif,
    regexp_count,
    regexp_substr,
    size,
    substring_index,
)

from triagekit.functions.columns import ColumnOrName, is_true, translate
from triagekit.functions.text import null_to_empty
from triagekit.operators.catalog import MAX_STEPS, with_playbook
from triagekit.operators.escalation import DEFAULT_POLICY, Policy, promised_window
from triagekit.operators.events import ticket_field

WORD_LIMIT = 150

OPENINGS = {
    "NEGATIVE": "We are sorry, and we apologize for the trouble this has caused.",
    "MIXED": "Thank you for telling us both what works and what does not.",
    "POSITIVE": "Thank you for your kind words.",
    "NEUTRAL": "Thank you for getting in touch.",
}
GENERAL_STEPS = (
    "Open the console and check the status of the affected resource.",
    "Search the service logs for errors around the time the problem began.",
    "Compare the current metrics with those of a normal day.",
)
INFORMATION_REQUEST = "Please send us any error messages, the affected resources and the time at which this began."


def draft_replies(
    documents: DataFrame,
    catalog: DataFrame,
    priority: ColumnOrName = "reply.priority",
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Add a six-part ``response_text`` with its ``scenario_id``, ``step_count`` and ``promised_window``.

    The parts are greeting, acknowledgment, numbered steps, request for information, next steps and
    closing. Tickets without a playbook fall back to ``GENERAL_STEPS``. Null values are omitted from the text.
    """
    keyed = documents.withColumns(
        {name: ticket_field(name) for name in ("product", "issue_type")}
    )
    enriched = with_playbook(keyed, catalog).withColumns(
        {
            "steps": coalesce("steps", lit(list(GENERAL_STEPS))),
            "promised_window": promised_window(priority, policy),
        }
    )
    greeting = _wrap_value(
        "Dear ",
        coalesce(nullif(ticket_field("full_name"), lit("")), lit("customer")),
        ",",
    )
    acknowledgment = _concat_parts(
        coalesce(
            translate("sentiment_result.Sentiment", OPENINGS), lit(OPENINGS["NEUTRAL"])
        ),
        lit(" We have read your report"),
        _wrap_value(" on ", "product"),
        _wrap_value(" concerning ", "issue_type"),
        lit("."),
    )
    steps = _concat_parts(
        lit("Please try the following:"),
        *(
            _wrap_value(f"\n{index + 1}. ", get("steps", index))
            for index in range(MAX_STEPS)
        ),
    )
    next_steps = _concat_parts(
        lit("A specialist will contact you"),
        _wrap_value(" within ", "promised_window"),
        lit("."),
    )
    closing = _concat_parts(
        lit("Kind regards,\nSupport Desk"),
        _wrap_value("\nTicket ", ticket_field("ticket_id")),
    )
    response_text = concat_ws(
        "\n\n",
        greeting,
        acknowledgment,
        steps,
        lit(INFORMATION_REQUEST),
        next_steps,
        closing,
    )
    return enriched.select(
        *documents.columns,
        "scenario_id",
        size("steps").alias("step_count"),
        "promised_window",
        response_text.alias("response_text"),
    )


def check_format(tickets: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add validation columns for the length, greeting, ticket id and contact window of ``response_text``."""
    reply = null_to_empty("response_text")
    customer_name = nullif("customer_full_name", lit(""))
    word_count = regexp_count(reply, lit(r"[^ \t\r\n]+"))
    stated_window = regexp_substr(reply, lit("|".join(map(str, policy.values()))))
    return tickets.withColumns(
        {
            "word_count": word_count,
            "within_limit": word_count < WORD_LIMIT,
            "greets_by_name": is_true(
                substring_index(reply, "\n", 1).contains(customer_name)
            ),
            "cites_ticket": is_true(reply.contains(col("ticket_id"))),
            "promised_window": stated_window,
            "window_matches": is_true(
                stated_window == promised_window("priority", policy)
            ),
        }
    )


def _wrap_value(prefix: str, value: ColumnOrName, suffix: str = "") -> Column:
    """Concatenate ``prefix``, ``value`` and ``suffix``. Return null if ``value`` is null."""
    return concat(lit(prefix), value, lit(suffix))


def _concat_parts(*parts: Column) -> Column:
    return concat_ws("", *parts)
