"""Row factories for the feed tables. ``at`` sets a row's ingestion timestamp."""


def _make_row_factory(*columns: str):
    return lambda *values, **overrides: {
        **dict(zip(columns, values, strict=False)),
        **overrides,
    }


section_row = _make_row_factory(
    "nyhcpv_csv_nfeeder", "nyhcpv_csv_nsection", "nyhcpv_csv_nmaxhc"
)
feeder_row = _make_row_factory(
    "nyhcpv_csv_nfeeder", "nyhcpv_csv_fmaxhc", "nyhcpv_csv_fvoltage"
)
circuit = _make_row_factory("master_cdf", "feeder_max_hc", "hca_refresh_date")

# Utility 1 uses the same column names in both of its project feeds.
project_row = _make_row_factory("projectid", "projectcircuitid", "nameplaterating")
installed_der_row = _make_row_factory(
    "der_id", "der_interconnection_location", "der_nameplate_rating", "der_type"
)
planned_der_row = _make_row_factory(
    "interconnection_queue_request_id",
    "der_interconnection_location",
    "der_nameplate_rating",
    "der_status",
    "planned_installation_date",
)
installation_row = _make_row_factory(
    "installation_id", "capacity_kw", "location", "commission_date", "technology_type"
)
