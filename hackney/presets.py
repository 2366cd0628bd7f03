"""Trip-specific values shared by the operators: the raw contract, fills, day parts and layouts."""

from __future__ import annotations

from pyspark.sql import types as T

# The 18-column raw contract of the first monthly file layout, in file order.
RAW_CONTRACT = T.StructType([
    T.StructField("vendor_name", T.StringType(), True),
    T.StructField("Trip_Pickup_DateTime", T.StringType(), True),
    T.StructField("Trip_Dropoff_DateTime", T.StringType(), True),
    T.StructField("Passenger_Count", T.LongType(), True),
    T.StructField("Trip_Distance", T.DoubleType(), True),
    T.StructField("Start_Lon", T.DoubleType(), True),
    T.StructField("Start_Lat", T.DoubleType(), True),
    T.StructField("Rate_Code", T.DoubleType(), True),
    T.StructField("store_and_forward", T.DoubleType(), True),
    T.StructField("End_Lon", T.DoubleType(), True),
    T.StructField("End_Lat", T.DoubleType(), True),
    T.StructField("Payment_Type", T.StringType(), True),
    T.StructField("Fare_Amt", T.DoubleType(), True),
    T.StructField("surcharge", T.DoubleType(), True),
    T.StructField("mta_tax", T.DoubleType(), True),
    T.StructField("Tip_Amt", T.DoubleType(), True),
    T.StructField("Tolls_Amt", T.DoubleType(), True),
    T.StructField("Total_Amt", T.DoubleType(), True),
])
RAW_COLUMNS = [f.name for f in RAW_CONTRACT.fields]

# The columns of the later file layout, in file order.
RAW_CONTRACT_V2 = T.StructType([
    T.StructField("vendor_id", T.StringType(), True),
    T.StructField("pickup_datetime", T.StringType(), True),
    T.StructField("dropoff_datetime", T.StringType(), True),
    T.StructField("passenger_count", T.LongType(), True),
    T.StructField("trip_distance", T.DoubleType(), True),
    T.StructField("pickup_longitude", T.DoubleType(), True),
    T.StructField("pickup_latitude", T.DoubleType(), True),
    T.StructField("rate_code", T.LongType(), True),
    T.StructField("store_and_fwd_flag", T.StringType(), True),
    T.StructField("dropoff_longitude", T.DoubleType(), True),
    T.StructField("dropoff_latitude", T.DoubleType(), True),
    T.StructField("payment_type", T.StringType(), True),
    T.StructField("fare_amount", T.DoubleType(), True),
    T.StructField("surcharge", T.DoubleType(), True),
    T.StructField("mta_tax", T.DoubleType(), True),
    T.StructField("tip_amount", T.DoubleType(), True),
    T.StructField("tolls_amount", T.DoubleType(), True),
    T.StructField("total_amount", T.DoubleType(), True),
])

# Label column naming the monthly file a row came in.
MONTH = "month"

# Defaults for missing amounts (NULL or NaN become the value) and for the two code columns.
AMOUNT_DEFAULTS = {"Tip_Amt": 0.0, "Tolls_Amt": 0.0, "surcharge": 0.0, "mta_tax": 0.0}
CODE_DEFAULTS = {"Rate_Code": "Standard", "store_and_forward": "N"}

# Target types of the staged numeric casts.
CASTS = {"Passenger_Count": "int", "Trip_Distance": "float"}

# Text columns trimmed of spaces and upper-cased.
TEXT_COLUMNS = ["vendor_name", "Payment_Type"]

# Timestamp text columns and their one accepted form.
TIMESTAMP_COLUMNS = ["Trip_Pickup_DateTime", "Trip_Dropoff_DateTime"]
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Coordinate pairs (longitude, latitude) checked against the globe's bounds.
COORDINATE_PAIRS = [("Start_Lon", "Start_Lat"), ("End_Lon", "End_Lat")]

# Staged names of the coordinates, dropped from the daily summary.
STAGED_COORDINATES = ["start_lon", "start_lat", "end_lon", "end_lat"]

# Parts of the day by pickup hour, inclusive ranges, in sort order; other hours are night.
DAY_PARTS = [("morning", 5, 11), ("afternoon", 12, 17), ("evening", 18, 22)]
NIGHT = "night"
DAY_PART_ORDER = ["morning", "afternoon", "evening", "night"]

# Mean Earth radius in km for great-circle distances.
EARTH_RADIUS_KM = 6371.0

# Miles to kilometres.
KM_PER_MILE = 1.609344

# Features of the fare model, in vector order, and its label.
FEATURES = ["trip_distance", "trip_duration", "haversine_distance"]
LABEL = "fare_amt"

# Staged column order.
STAGED_COLUMNS = [c.lower() for c in RAW_COLUMNS] + ["trip_duration", "haversine_distance", MONTH]

# The later file layout: its column names mapped onto the first layout's raw names.
V2_TO_V1 = {
    "vendor_id": "vendor_name",
    "pickup_datetime": "Trip_Pickup_DateTime",
    "dropoff_datetime": "Trip_Dropoff_DateTime",
    "passenger_count": "Passenger_Count",
    "trip_distance": "Trip_Distance",
    "pickup_longitude": "Start_Lon",
    "pickup_latitude": "Start_Lat",
    "rate_code": "Rate_Code",
    "store_and_fwd_flag": "store_and_forward",
    "dropoff_longitude": "End_Lon",
    "dropoff_latitude": "End_Lat",
    "payment_type": "Payment_Type",
    "fare_amount": "Fare_Amt",
    "surcharge": "surcharge",
    "mta_tax": "mta_tax",
    "tip_amount": "Tip_Amt",
    "tolls_amount": "Tolls_Amt",
    "total_amount": "Total_Amt",
}

# Store-and-forward flag spellings of the later layout and their numeric codes.
FLAG_CODES = {"Y": 1.0, "1": 1.0, "N": 0.0, "0": 0.0}

# Layout labels.
LAYOUT_V1 = "v1"
LAYOUT_V2 = "v2"

# Validity problem codes, in report order.
PROBLEMS = ["bad_pickup", "bad_dropoff", "negative_duration", "bad_coordinates",
            "null_island", "bad_fare", "bad_passengers"]

# Accepted passenger counts.
MIN_PASSENGERS, MAX_PASSENGERS = 1, 6
