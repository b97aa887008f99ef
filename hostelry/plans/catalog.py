"""Every job by name, for the command line and for tests."""

from __future__ import annotations

from hostelry.plans import bookings, ingest, nightly, quality, reports, streams, upkeep

JOBS = {
    name: getattr(reports, name)
    for name in [
        "reservations_per_suite",
        "count_suites_of_type",
        "arrival_status",
        "arrival_status_corrected",
        "first_suites",
        "price_drift",
        "suites_outside_catalogue",
        "service_usage_by_service",
        "guest_stay_history",
        "suite_occupancy_by_month",
        "booked_revenue_by_suite_type",
        "service_spend_per_reservation",
        "daily_house_count",
        "approx_distinct_guests_per_suite_type",
        "approx_nights_quantiles",
        "client_view",
        "client_contacts",
        "suite_type_view",
        "suite_view",
        "reservation_client_view",
        "reservation_client_named_view",
        "reservation_suite_view",
        "reservation_total_view",
        "service_request_view",
        "occupancy_by_floor_and_month",
        "overbooked_nights",
        "monthly_revenue",
        "household_contacts",
        "vacancy_gaps",
        "duplicate_guests",
        "services_ordered_together",
        "revpar_by_month",
        "booking_pace",
        "forecast_demand",
        "stay_availability",
    ]
}
JOBS.update(
    {
        name: getattr(bookings, name)
        for name in [
            "price_reservations",
            "booking_conflicts",
            "booking_conflicts_closed",
            "admit_bookings",
            "admit_bookings_closed",
            "requests_outside_stay",
            "stored_requests_outside_stay",
            "past_dated_bookings",
            "stored_double_bookings",
            "alternative_suites",
        ]
    }
)
JOBS.update(
    {
        name: getattr(quality, name)
        for name in [
            "check_not_null",
            "check_lengths",
            "check_contact_formats",
            "check_domains",
            "check_ranges",
            "check_row_consistency",
            "check_primary_keys",
            "check_unique_keys",
            "check_foreign_keys",
            "audit_stored_tables",
        ]
    }
)
JOBS.update(
    {
        name: getattr(ingest, name)
        for name in [
            "ingest_bookings",
            "ingest_guests",
            "ingest_service_requests",
            "ingest_services",
            "update_reservations",
            "delete_suite_types",
            "delete_unreferenced",
            "rejections_by_rule",
            "lookup_reservations",
            "expand_suites",
            "expand_reservations",
            "expand_service_requests",
            "load_hotel_tables",
            "cluster_reservations_by_suite",
            "guest_feed_merge",
            "relocate_double_bookings",
        ]
    }
)
JOBS["nightly_load"] = nightly.nightly_load
JOBS["clean_stored_tables"] = upkeep.clean_stored_tables
JOBS["erase_past_guests"] = upkeep.erase_past_guests
JOBS.update(
    {
        name: getattr(streams, name)
        for name in [
            "stream_bookings",
            "stream_guests",
            "stream_service_requests",
            "stream_stay_changes",
            "stream_reservations_per_suite",
        ]
    }
)

# What each job returns, in one line.
PURPOSES = {
    "reservations_per_suite": "stays per booked room with its category's capacity",
    "count_suites_of_type": "for each category name pattern, rooms of the one matching category against all rooms",
    "arrival_status": "one status sentence per stay, past or future, in the standard wording",
    "arrival_status_corrected": "one status sentence per stay: past, in the hotel now, or future",
    "first_suites": "the first rooms by room number",
    "price_drift": "stays whose booked amount differs from today's rate times nights",
    "suites_outside_catalogue": "rooms missing from the catalogue, with the reason and whether they can be priced",
    "service_usage_by_service": "requests, first and last date and revenue per service",
    "guest_stay_history": "stays, nights, booked total, first arrival and last departure per guest",
    "suite_occupancy_by_month": "booked nights and stays per room and calendar month",
    "booked_revenue_by_suite_type": "stays, nights and booked amount per category and arrival month",
    "service_spend_per_reservation": "service requests, their value and the grand total per stay",
    "daily_house_count": "arrivals, departures and guests in the house for every day",
    "approx_distinct_guests_per_suite_type": "approximate distinct guests per category",
    "approx_nights_quantiles": "approximate median, 90th and 99th percentile of stay length per category",
    "client_view": "every guest with a full name",
    "client_contacts": "the contact list shared with another team",
    "suite_type_view": "each category with its layout",
    "suite_view": "the room catalogue: floor, category, price and layout",
    "reservation_client_view": "each stay with its guest's names and contacts",
    "reservation_client_named_view": "each stay with its guest's full name and contacts",
    "reservation_suite_view": "each stay with its room and the amount fixed at booking",
    "reservation_total_view": "each stay with its room and a total at today's rate",
    "service_request_view": "each service request with the service's name and price",
    "occupancy_by_floor_and_month": "room-nights sold against room-nights offered per floor and month",
    "overbooked_nights": "every room-night with more than one stay in the house",
    "monthly_revenue": "booked amounts and service revenue per calendar month",
    "household_contacts": "guests linked by shared phone numbers or emails, grouped as households",
    "vacancy_gaps": "every run of empty nights of a room between its first and last stay",
    "duplicate_guests": "guests registered under several passports with the same names and birth date",
    "price_reservations": "incoming booking requests priced at today's rate",
    "booking_conflicts": "stored stays clashing with each request under the standard rule",
    "booking_conflicts_closed": "stored stays overlapping each request, ends included",
    "admit_bookings": "first-come-first-served admission under the standard rule",
    "admit_bookings_closed": "first-come-first-served admission under the corrected rule",
    "requests_outside_stay": "incoming service requests dated outside their stay",
    "stored_requests_outside_stay": "stored service requests dated outside their stay",
    "past_dated_bookings": "booking requests already in the past at a given moment",
    "stored_double_bookings": "stored stays sharing their room with another, with shared nights",
    "check_not_null": "missing required values in tables and feeds",
    "check_lengths": "text longer than its declared width in bytes",
    "check_contact_formats": "phone numbers and emails that break their formats",
    "check_domains": "values outside their allowed sets",
    "check_ranges": "numbers out of range in categories, layouts and rooms",
    "check_row_consistency": "layouts that disagree with their room count; stays ending before they start",
    "check_primary_keys": "repeated keys, and incoming passports already known",
    "check_unique_keys": "categories sharing a name; layouts sharing variant, beds and rooms",
    "check_foreign_keys": "references with no parent row",
    "audit_stored_tables": "every rule violation in the stored tables, written as a table",
    "ingest_bookings": "validated, priced and admitted booking feed appended to reservation",
    "ingest_guests": "validated guest feed appended to client",
    "ingest_service_requests": "validated request feed appended to service_request",
    "ingest_services": "validated service feed appended to service",
    "update_reservations": "stay changes applied to a new reservation snapshot",
    "delete_suite_types": "categories removed, their rooms left without a category",
    "delete_unreferenced": "parent rows deleted unless a child refers to them",
    "rejections_by_rule": "rejected rows per feed and rule, written as a table",
    "lookup_reservations": "the stored stay matching each incoming request",
    "expand_suites": "a block of rooms for every category",
    "expand_reservations": "every guest booked into each of the first rooms",
    "expand_service_requests": "listed services ordered for every stay on one date",
    "load_hotel_tables": "rows read per table, with tables and views registered by name",
    "cluster_reservations_by_suite": "reservation and suite rewritten sorted by room and category",
    "stream_bookings": "booking feed admitted continuously, same outcome as one batch",
    "stream_guests": "guest feed registered continuously, same outcome as one batch",
    "stream_service_requests": "request feed validated continuously, same outcome as one batch",
    "stream_stay_changes": "stay changes applied continuously, each seeing all earlier ones",
    "guest_feed_merge": "every guest after the registration feed added new ones and updated contacts",
    "relocate_double_bookings": "double-booked stays with a free room of the same category for each",
    "alternative_suites": "free rooms of the same category for requests whose room is taken",
    "services_ordered_together": "pairs of services in one stay, and how much more often than by chance",
    "revpar_by_month": "nights sold, daily rate and revenue per available room-night by month",
    "booking_pace": "how much of each arrival month's demand had come in by each number of days before",
    "forecast_demand": "stays expected in the house per category and night of the coming quarter",
    "stay_availability": "rooms free throughout and the price, per category, arrival day and length of stay",
    "clean_stored_tables": "rules broken by stored rows, with cleaned tables and quarantined rows written",
    "erase_past_guests": "every stay with a substitute for guests long gone, whose personal data is erased",
    "nightly_load": "all five feeds loaded in dependency order, with the changed tables written",
    "stream_reservations_per_suite": "running reservation counts per room from a stream",
}
