-- Store every listing row with its coordinates, and list the addresses that have none.
SELECT city, snapshot_date, listing_id, address, lng, lat FROM $located_listings
