-- uses: well_unit_parcels
SELECT DISTINCT category, well_uid, well_name, unit_uid, gis_link FROM well_unit_parcels
