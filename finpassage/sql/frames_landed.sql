-- news_stream_scan: every frame once, unchanged
SELECT frame_id, received_at, value FROM news_frames
