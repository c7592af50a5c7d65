"""Declared schemas of the landed tables and of the two published aggregates."""

from __future__ import annotations

PRODUCT = (
    "struct<type:string,productYear:string,productMake:string,productModel:string,"
    "manufacturer:string,size:string>"
)

EMISSIONS = (
    "struct<emissionsInfo:array<struct<efid:string,salesArea:string,score:string,"
    "smartwayScore:string,standard:string,stdText:string>>>"
)

# Landing columns of a station page: where and when the record arrived.
STATION_LANDING = ["request_id", "page", "rec_pos", "fetched_at"]

# The seven station fields the locator marks as deprecated.
DEPRECATED_STATION_COLUMNS = [
    "groups_with_access_code",
    "ng_fill_type_code",
    "ng_psi",
    "ng_vehicle_class",
    "cng_vehicle_class",
    "lng_vehicle_class",
    "groups_with_access_code_fr",
]

STATION_FEED = (
    "id bigint, request_id bigint, page int, rec_pos int, fetched_at timestamp_ntz, "
    "station_name string, fuel_type_code string, status_code string, street_address string, "
    "city string, state string, zip string, country string, latitude double, longitude double, "
    "access_code string, access_days_time string, owner_type_code string, facility_type string, "
    "date_last_confirmed string, open_date string, updated_at string, "
    "ev_level1_evse_num double, ev_level2_evse_num double, ev_dc_fast_num double, "
    "ev_workplace_charging boolean, ev_network string, ev_network_web string, ev_pricing string, "
    "station_phone string, ev_connector_types array<string>, "
    "groups_with_access_code string, groups_with_access_code_fr string, ng_fill_type_code string, "
    "ng_psi string, ng_vehicle_class string, cng_vehicle_class string, lng_vehicle_class string"
)

COMPLAINT_FEED = (
    "odiNumber bigint, request_id bigint, manufacturer string, crash boolean, fire boolean, "
    "numberOfInjuries int, numberOfDeaths int, dateOfIncident string, dateComplaintFiled string, "
    f"vin string, components string, summary string, products array<{PRODUCT}>, "
    "ingested_at timestamp_ntz"
)

VEHICLE_SPECS = (
    "id bigint, request_id bigint, year int, make string, model string, baseModel string, "
    "VClass string, drive string, trany string, cylinders int, displ double, fuelType string, "
    "atvType string, evMotor string, city08 int, highway08 int, comb08 int, combE double, "
    "range int, co2TailpipeGpm double, youSaveSpend int, createdOn string, modifiedOn string, "
    f"emissionsList {EMISSIONS}, fetched_at timestamp_ntz"
)

API_RESPONSES = (
    "response_id bigint, request_id bigint, endpoint string, url string, status_code int, "
    "content_type string, fetched_at timestamp_ntz, body string"
)

FETCH_REQUESTS = (
    "request_id bigint, dataset string, access string, fuel_type string, state string, "
    "make string, model string, model_year string, vehicle_id bigint, accept_header string, "
    "requested_at timestamp_ntz"
)

RECALLS = (
    "recall_id bigint, campaign_number bigint, make string, model string, model_year string, "
    "component string, report_date string"
)

# Declared schemas as DDL strings; spark.read.schema accepts them directly.
TABLES: dict[str, str] = {
    "station_feed": STATION_FEED,
    "complaint_feed": COMPLAINT_FEED,
    "vehicle_specs": VEHICLE_SPECS,
    "api_responses": API_RESPONSES,
    "fetch_requests": FETCH_REQUESTS,
    "recalls": RECALLS,
}

# Published aggregates, in their column order.
CONNECTOR_COUNT_COLUMNS = [
    "monthYearHistory", "fuel_type_code", "country", "state", "city", "ev_connector_types",
    "numDifConnectors",
]
COMPLAINT_COUNT_COLUMNS = [
    "manufacturer", "productMake", "productModel", "productYear", "components", "numComplaints",
    "dateExtraction",
]
