-- The distance between the rows named point and site; null if a coordinate is.
if(point.lat + point.lon + site.lat + site.lon IS NULL, NULL, 12742 * asin(least(1, sqrt(abs(
    sin(radians(point.lat - site.lat) / 2) ** 2
    + sin(radians(point.lon - site.lon) / 2) ** 2 * cos(radians(point.lat)) * cos(radians(site.lat))
)))))
