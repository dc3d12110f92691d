WITH {feed_links}
SELECT feed_offset, status AS reason FROM feed_status WHERE status <> 'loaded'
