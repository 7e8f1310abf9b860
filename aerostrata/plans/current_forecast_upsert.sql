SELECT * FROM $city_hours
