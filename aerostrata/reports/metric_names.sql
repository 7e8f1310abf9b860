-- The nine analysed indicators, numbered in their usual order.
SELECT unnest([
    'temperature_2m', 'relative_humidity_2m', 'precipitation', 'wind_speed_10m',
    'pm10', 'pm2_5', 'carbon_monoxide', 'nitrogen_dioxide', 'ozone'
]) AS metric, unnest(range(9)) AS number
