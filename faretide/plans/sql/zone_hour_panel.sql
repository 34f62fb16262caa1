SELECT zone_id, hour_start, n_snapshots AS snapshots, drivers AS avg_drivers_online, requests, surge AS avg_surge
FROM panel
