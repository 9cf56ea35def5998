"""Column expressions shared by the jobs: parsing, validation and amounts."""

from shoplake.functions.columns import (
    EVENT_TIME_FORMAT,
    ID_FORMATS,
    PRICE_SENTINEL,
    amount,
    bad_event_time,
    bad_price_text,
    batch_date,
    calendar_month,
    event_time_or_null,
    id_format_ok,
    normal_text,
    parse_event_time_strict,
    price_from_text,
    ratio,
    reconcile_price,
    too_long,
    zero_if_null,
)
