"""Traffic aggregates and yearly trends by borough, road and count point."""
