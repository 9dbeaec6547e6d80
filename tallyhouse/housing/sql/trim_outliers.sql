SELECT id, total_area, rooms, balcony, ceiling_height
FROM flats
QUALIFY total_area < quantile_disc(total_area, 0.99) OVER ()
    AND (rooms < quantile_disc(rooms, 0.99) OVER ()) IS NOT false
    AND (balcony < quantile_disc(balcony, 0.99) OVER ()) IS NOT false
    AND (ceiling_height < quantile_disc(ceiling_height, 0.99) OVER ()) IS NOT false
    AND (ceiling_height > quantile_disc(ceiling_height, 0.01) OVER ()) IS NOT false
