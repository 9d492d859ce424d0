-- Every 5th frame, all images (DuckDB).
SELECT * FROM video_frames WHERE frame_number % 5 = 0
