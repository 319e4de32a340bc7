"""Small hand-written readings covering boundaries, NULLs, repeats and odd text."""

from trafficlake.schema import READING_SCHEMA

EDGE_ROWS = [
    ("SENSOR_1", "R-101", "autoroute", "Centre-Ville", 100, 30.0, 81, "2024-01-01T08:00:00"),
    ("SENSOR_2", "R-101", "autoroute", "Centre-Ville", 60, 50.0, 80, "2024-01-01T10:59:59.999999"),
    ("SENSOR_3", "R-101", "rue", "Centre-Ville", 140, 5.0, 95, "2024-01-01T17:00:00.000001"),
    ("SENSOR_4", "A-205", "avenue", "Zone Industrielle", 90, 20.0, 85, "2024-01-01T19:59:59.500000"),
    ("SENSOR_4", "A-205", "avenue", "Zone Industrielle", 90, 20.0, 85, "2024-01-01T19:59:59.500000"),
    ("SENSOR_5", "A-205", "avenue", "Zone Industrielle", 30, 80.0, 10, "2024-01-01T20:00:00"),
    ("SENSOR_6", "R-12", "rue", "Quartier Résidentiel", 10, 35.0, 5, "2024-01-01T07:59:59.999999"),
    ("SENSOR_7", "R-12", "rue", "Quartier Résidentiel", None, None, None, "2024-01-02T00:00:00"),
    ("SENSOR_8", "A-55", "autoroute", "Aéroport", None, 100.0, 40, "2024-01-02T11:00:00"),
    ("SENSOR_9", "R-330", None, None, 70, 25.0, 90, None),
    ("SENSOR_10", "R-330", " rue", "Aéroport ", 65535, 999.9, 101, "2024-01-02 11:00"),
    ("SENSOR_11", "R-330", "rue", "Quartier Résidentiel", -1, -1.0, -1, "2024-01-02T11:00:00+01:00"),
    ("SENSOR_12", "R-330", "Rue", "Zone  d'Étang", 0, 255.0, 100, "2024-02-30T00:00:00"),
    ("SENSOR_13", "", "", "", 5, 40.0, 50, ""),
    (None, None, None, None, None, None, None, None),
]


def edge_df(spark):
    return spark.createDataFrame(EDGE_ROWS, READING_SCHEMA)
