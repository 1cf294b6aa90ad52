"""Geospatial operators: radius joins, nearest neighbours, clusters, medians and polygons."""
